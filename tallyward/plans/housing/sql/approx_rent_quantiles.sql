-- The plain rent quartiles, after repeating each rented home by its weight.
SELECT survey_year, countyfip, bedrooms, count(*) AS households,
       quantile_disc(rentgrs, 0.25) AS rent_p25,
       quantile_disc(rentgrs, 0.5) AS rent_p50,
       quantile_disc(rentgrs, 0.75) AS rent_p75
FROM (
    SELECT survey_year, countyfip, bedrooms, rentgrs, unnest(range(hhwt))
    FROM persons
    WHERE pernum = 1 AND ownershp = 2
)
GROUP BY ALL
