-- Doubled-up school-age children per county.
-- uses: weighted_persons, county_names
SELECT survey_year, countyfip, county, count(*) AS sample_size,
       count(*) - count(z) AS unknown_count,
       coalesce(sum(z), 0)::BIGINT AS total,
       sqrt((n * coalesce(sum(z * z), 0) - total::HUGEINT * total) / nullif(n - 1, 0)) AS total_se,
       1.645e0 * total_se AS margin_90
FROM weighted_persons LEFT JOIN county_names USING (countyfip)
WHERE age BETWEEN 5 AND 17
GROUP BY survey_year, countyfip, county, n
