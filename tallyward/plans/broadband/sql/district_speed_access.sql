-- How much of each district's region has an offer of each speed.
-- uses: region_areas, district_covered_area
SELECT cd_code, min_speed, district_area, if(area >= 0.001, area, 0) AS covered_area,
       if(area >= 0.001, area, 0) / nullif(district_area, 0) AS covered_share
FROM (SELECT *, unnest([25, 100, 1000]) AS min_speed FROM district_covered_area)
LEFT JOIN region_areas
  ON question = 'covered' AND subject = cd_code AND partner = min_speed::VARCHAR
