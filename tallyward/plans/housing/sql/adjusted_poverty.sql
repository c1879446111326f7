-- Poverty ratios under the local cost of housing.
-- uses: area_median_rent
SELECT person_id, adjustment,
       round_even(poverty * (1 / nullif(adjustment, 0)), 0)::BIGINT AS poverty_adj,
       round_even(poverty_head * (1 / nullif(adjustment, 0)), 0)::BIGINT AS poverty_head_adj
FROM (
    SELECT person_id, poverty, poverty_head,
           amgr / CASE survey_year WHEN 2019 THEN 1086 WHEN 2021 THEN 1150 WHEN 2022 THEN 1294
           END AS r,
           CASE WHEN ownershp = 1 AND mortgage = 1 THEN 0.402e0 * r + 0.598e0
                WHEN ownershp = 1 AND mortgage = 2 OR mortgage IN (3, 4) THEN 0.504e0 * r + 0.496e0
                WHEN ownershp = 2 AND mortgage = 0 THEN 0.514e0 * r + 0.486e0
           END AS adjustment
    FROM persons LEFT JOIN area_median_rent USING (survey_year, statefip, puma)
)
