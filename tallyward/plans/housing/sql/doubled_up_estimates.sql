-- Totals and multipliers per county and statewide (countyfip null), from residuals taken directly.
-- uses: weighted_persons
SELECT survey_year, area AS countyfip, race_comb, count(*) AS sample_size,
       CASE WHEN count(z) = count(*) THEN sum(z)::BIGINT END AS total,
       sqrt((n * sum(z * z) - total::HUGEINT * total) / nullif(n - 1, 0)) AS total_se,
       CASE WHEN total <> 0 OR total = 0 AND sum(v) <> 0 THEN total / sum(v) END AS mult,
       CASE WHEN total IS NOT NULL
            THEN sqrt(n / nullif(n - 1, 0) * sum((z - ratio * v) ** 2)) / abs(sum(v))
       END AS mult_se
FROM (
    SELECT *, sum(z) OVER cell / nullif(sum(v) OVER cell, 0) AS ratio
    FROM (
        SELECT survey_year, race_comb, n, z, v, unnest([countyfip, NULL]) AS area
        FROM weighted_persons
    )
    WINDOW cell AS (PARTITION BY survey_year, area, race_comb)
)
GROUP BY survey_year, area, race_comb, n
