-- Doubled-up totals and multipliers under five poverty thresholds.
-- uses: adjusted_poverty, doubled_up_categories, person_groups
SELECT survey_year, race_comb, threshold,
       CASE WHEN count(z) = count(*) THEN sum(z)::BIGINT END AS total,
       CASE WHEN count(z) = count(*) THEN sum(z * student_aged)::BIGINT END AS school_age_total,
       nullif(total / school_age_total, 'NaN') AS mult
FROM (
    SELECT *, perwt
               * (poverty_adj <= threshold AND poverty_head_adj <= threshold AND guest)::BIGINT AS z
    FROM (
        SELECT survey_year, race_comb, student_aged, perwt, poverty_adj, poverty_head_adj,
               1 IN (middle_generation, younger_relative, grandchild, married_child,
                     non_relative, single_adult_child, older_relative) AS guest,
               unnest([50, 100, 125, 150, 200]) AS threshold
        FROM persons
        JOIN adjusted_poverty USING (person_id)
        JOIN doubled_up_categories USING (person_id)
        JOIN person_groups USING (person_id)
    )
)
GROUP BY survey_year, race_comb, threshold
