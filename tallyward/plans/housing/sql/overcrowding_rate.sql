-- The weighted share of household members in overcrowded homes, per survey area.
-- uses: person_groups
SELECT survey_year, statefip, puma, count(*) AS sample_size, rate,
       sqrt(n / nullif(n - 1, 0) * sum((z - rate * perwt) ** 2)) / abs(sum(perwt)) AS rate_se
FROM (
    SELECT survey_year, statefip, puma, n, perwt, if(numprec / 2 > bedrooms - 1, perwt, 0) AS z,
           sum(z) OVER area / nullif(sum(perwt) OVER area, 0) AS rate
    FROM persons JOIN person_groups USING (person_id)
    WHERE bedrooms > 0
    WINDOW area AS (PARTITION BY survey_year, statefip, puma)
)
GROUP BY survey_year, statefip, puma, rate, n
