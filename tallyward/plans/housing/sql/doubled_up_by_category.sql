-- The doubled-up people of each race, split by their relationship to the household.
-- uses: weighted_persons
SELECT *, total / nullif(sum(total) OVER (PARTITION BY survey_year, race_comb), 0) AS share
FROM (
    SELECT survey_year, race_comb, category, sum(if(flag = 1, w, 0))::BIGINT AS total,
           sqrt((n * sum(if(flag = 1, w * w, 0)) - total::HUGEINT * total) / nullif(n - 1, 0))
               AS total_se,
           sum(if(flag IS NULL, w, 0))::BIGINT AS unknown_weight
    FROM (
        SELECT survey_year, race_comb, n, perwt::HUGEINT AS w, COLUMNS('^du[1-7]$')
        FROM weighted_persons
    )
    UNPIVOT INCLUDE NULLS (flag FOR category IN (du1, du2, du3, du4, du5, du6, du7))
    GROUP BY survey_year, race_comb, category, n
)
