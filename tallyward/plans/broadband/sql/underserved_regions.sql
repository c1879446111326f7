-- Every underserved district with the region of all such districts that it can reach.
-- uses: district_mean_speeds, district_neighbors
WITH RECURSIVE slow AS (
    SELECT DISTINCT cd_code
    FROM districts LEFT JOIN district_mean_speeds USING (cd_code)
    WHERE coalesce(overlap_area, 0) = 0 OR round(avg_dn, 3) < 100
), links AS (
    SELECT unnest([cd_code_a, cd_code_b]) AS here, unnest([cd_code_b, cd_code_a]) AS there
    FROM district_neighbors
    WHERE cd_code_a IN (FROM slow) AND cd_code_b IN (FROM slow)
), reach AS (
    SELECT cd_code, cd_code AS here FROM slow
    UNION
    SELECT cd_code, there FROM reach JOIN links USING (here)
)
SELECT cd_code, min(here) AS region_code, count(*) AS region_size FROM reach GROUP BY cd_code
