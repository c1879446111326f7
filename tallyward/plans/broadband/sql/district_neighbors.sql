-- The district codes whose regions touch or overlap.
-- uses: region_areas
SELECT subject AS cd_code_a, partner AS cd_code_b, if(area >= 0.001, 'overlap', 'touch') AS contact,
       if(area >= 0.001, area, 0) AS shared_area
FROM region_areas
WHERE question = 'shared'
