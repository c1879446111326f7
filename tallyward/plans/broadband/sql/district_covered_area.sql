-- How much of each district's region has consumer service.
-- uses: region_areas, shape_boxes
SELECT region.subject AS cd_code, region.area AS district_area,
       if(covered.area >= 0.001, covered.area, 0) AS covered_area,
       covered_area / nullif(district_area, 0) AS covered_share
FROM region_areas AS region
LEFT JOIN region_areas AS covered
  ON covered.question = 'covered' AND covered.subject = region.subject AND covered.partner IS NULL
WHERE region.question = 'region'
  AND region.subject IN (
      SELECT cd_code FROM districts JOIN shape_boxes ON kind = 'district' AND id = object_id)
