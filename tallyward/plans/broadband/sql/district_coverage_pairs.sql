-- The districts and coverage features that share a point.
-- uses: shape_overlaps
SELECT object_id, feature_id, cd_code, layer_name
FROM shape_overlaps
JOIN districts USING (object_id)
JOIN broadband_coverage ON kind = 'feature' AND id = feature_id
