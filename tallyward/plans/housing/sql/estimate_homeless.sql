-- Estimated homeless people, beside the shares of the population and of doubled-up people.
-- uses: tidy_student_counts, tidy_population, student_multipliers, doubled_up_counts
WITH everyone AS (
    SELECT county, race, students, total,
           CASE WHEN bool_and(total IS NOT NULL) OVER place THEN total / sum(total) OVER place
           END AS total_prop
    FROM tidy_student_counts FULL JOIN tidy_population USING (county, race)
    WINDOW place AS (PARTITION BY county)
), large AS (
    SELECT everyone.*,
           if(students IS NULL, 0, nullif(students * mult, 'NaN')) AS estimated_total,
           if(students IS NULL, 0, students * mult_se) AS estimated_total_se
    FROM everyone JOIN student_multipliers ON race = race_comb AND survey_year = 2021
    WHERE total > 1000
), shared AS (
    SELECT *,
           CASE WHEN bool_and(estimated_total IS NOT NULL) OVER place
                THEN nullif(estimated_total / sum(estimated_total) OVER place, 'NaN')
           END AS estimated_prop
    FROM large
    WINDOW place AS (PARTITION BY county)
), doubled AS (
    SELECT county, race_comb AS race, total AS doubledup, total_se AS doubledup_se
    FROM doubled_up_counts
    WHERE survey_year = 2021
)
SELECT *, nullif(doubledup / sum(doubledup) OVER (PARTITION BY county), 'NaN') AS doubledup_prop
FROM shared FULL JOIN doubled USING (county, race)
