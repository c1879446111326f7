-- The county names of the reports beside those of the census.
-- uses: tidy_student_counts, tidy_population
SELECT county, sum(students)::BIGINT AS students, sum(people)::BIGINT AS population,
       CASE WHEN count(people) = 0 THEN 'not in census' WHEN count(students) = 0 THEN 'no counts'
            ELSE 'matched' END AS status
FROM (
    SELECT county, students FROM tidy_student_counts
    UNION ALL BY NAME SELECT county, coalesce(total, 0) AS people FROM tidy_population
)
GROUP BY county
