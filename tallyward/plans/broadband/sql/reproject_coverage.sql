-- The measures of every coverage feature in Web Mercator.
-- uses: shape_boxes
SELECT feature_id, vertex_count, min_x, min_y, max_x, max_y, area
FROM broadband_coverage LEFT JOIN shape_boxes ON kind = 'feature' AND id = feature_id
