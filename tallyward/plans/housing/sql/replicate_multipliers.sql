-- Student multipliers with the scatter of their 80 replicates.
-- uses: doubled_up_estimates, replicate_sums
SELECT survey_year, race_comb, mult,
       CASE WHEN isfinite(mult) AND count(ratio) = 80
            THEN sqrt(4 / 80 * sum((ratio - mult) ** 2))
       END AS replicate_se,
       CASE WHEN total IS NOT NULL THEN (80 - count(ratio))::INT END AS empty_replicates
FROM doubled_up_estimates
JOIN (
    SELECT survey_year, race_comb, replicate, sum(z) / nullif(sum(v), 0) AS ratio
    FROM replicate_sums
    GROUP BY ALL
) USING (survey_year, race_comb)
WHERE countyfip IS NULL
GROUP BY survey_year, race_comb, mult, total
