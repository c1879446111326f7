-- Statewide doubled-up totals with errors by person and by household.
-- uses: weighted_persons, doubled_up_estimates
SELECT survey_year, race_comb, total, total_se AS person_se,
       sqrt((m * sum(z * z) - total::HUGEINT * total) / nullif(m - 1, 0)) AS household_se,
       (household_se / nullif(total_se, 0)) ** 2 AS design_effect
FROM doubled_up_estimates
JOIN (
    SELECT survey_year, race_comb, serial, sum(z) AS z FROM weighted_persons GROUP BY ALL
) USING (survey_year, race_comb)
JOIN (SELECT survey_year, count(DISTINCT serial) AS m FROM persons GROUP BY ALL) USING (survey_year)
WHERE countyfip IS NULL
GROUP BY survey_year, race_comb, total, total_se, m
