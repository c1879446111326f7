-- The area that each district row shares with each consumer feature.
-- uses: shape_overlaps, shape_boxes
SELECT object_id, feature_id, cd_code, max_ad_dn, max_ad_up, piece.area,
       piece.area / nullif(whole.area, 0) AS feature_fraction
FROM shape_overlaps AS piece
JOIN shape_boxes AS whole USING (kind, id)
JOIN districts USING (object_id)
JOIN broadband_coverage ON kind = 'feature' AND id = feature_id
WHERE layer_name = 'Fixed_Consumer_Deployment'
