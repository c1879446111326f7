-- Doubled-up people (z) and those of school age (v) under each replicate weight.
-- uses: weighted_persons
SELECT survey_year, countyfip, race_comb, replicate,
       sum(weight::BIGINT * doubledup) AS z, sum(weight::BIGINT * doubledup * student_aged) AS v
FROM (
    SELECT survey_year, countyfip, race_comb, doubledup, student_aged, COLUMNS('^repwtp')
    FROM weighted_persons
) UNPIVOT (weight FOR replicate IN (COLUMNS('^repwtp')))
GROUP BY ALL
