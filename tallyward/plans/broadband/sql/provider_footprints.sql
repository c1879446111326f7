-- The summed area of each provider's features, and the area of their union.
-- uses: region_areas, shape_boxes
SELECT layer_name, provider, count(*) AS feature_count, sum(feature.area) AS summed_area,
       footprint.area AS footprint_area
FROM broadband_coverage
JOIN shape_boxes AS feature ON kind = 'feature' AND id = feature_id
JOIN region_areas AS footprint
  ON question = 'footprint' AND subject = layer_name AND partner IS NOT DISTINCT FROM provider
GROUP BY ALL
