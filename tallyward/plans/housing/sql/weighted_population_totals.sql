-- People by race and age group; every person also counts under the label 'All' of both.
-- uses: person_groups
SELECT survey_year, race_label AS race_comb, age_group, count(*) AS sample_size,
       sum(z)::BIGINT AS total,
       sqrt((n * sum(z * z) - sum(z) * sum(z)) / nullif(n - 1, 0)) AS total_se
FROM (
    SELECT *, unnest([if(student_aged = 1, 'school_age', 'other_age'), 'All']) AS age_group
    FROM (
        SELECT survey_year, n, student_aged, perwt::HUGEINT AS z,
               unnest([race_comb, 'All']) AS race_label
        FROM persons JOIN person_groups USING (person_id)
    )
)
GROUP BY survey_year, race_label, age_group, n
