-- Each person's race group and school age, with n, the size of their year's sample.
SELECT person_id,
       CASE WHEN hispan <> 0 THEN 'Latino'
            WHEN race BETWEEN 1 AND 3 THEN ['White', 'Black', 'AIAN'][race]
            WHEN race BETWEEN 4 AND 6 THEN 'AAPI'
            WHEN race IN (8, 9) THEN 'Two or More'
            ELSE 'Other'
       END AS race_comb,
       (age BETWEEN 5 AND 17)::INT AS student_aged,
       count(*) OVER (PARTITION BY survey_year) AS n
FROM persons
