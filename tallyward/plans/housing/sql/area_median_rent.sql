-- The plain median rent of standard homes, after repeating each home by its weight.
SELECT survey_year, statefip, puma, printf('%02d%05d', statefip, puma) AS geoid,
       count(DISTINCT person_id) AS households, median(rentgrs::DOUBLE) AS amgr
FROM (
    SELECT person_id, survey_year, statefip, puma, rentgrs, unnest(range(hhwt))
    FROM persons
    WHERE pernum = 1 AND ownershp = 2 AND bedrooms = 3 AND kitchen = 4 AND plumbing = 20
)
GROUP BY survey_year, statefip, puma
