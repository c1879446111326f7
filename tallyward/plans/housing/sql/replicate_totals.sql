-- Doubled-up totals with the scatter of their 80 replicates.
-- uses: doubled_up_estimates, replicate_sums
SELECT survey_year, countyfip, race_comb, total,
       sqrt(4 / 80 * sum((z - total) ** 2)) AS replicate_se, total_se AS linear_se
FROM doubled_up_estimates JOIN replicate_sums USING (survey_year, countyfip, race_comb)
GROUP BY ALL
