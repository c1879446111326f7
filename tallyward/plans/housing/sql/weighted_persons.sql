-- Classified persons with their weight if doubled up (z), and if of school age as well (v).
-- uses: classify_doubled_up, person_groups
SELECT *, perwt::HUGEINT * doubledup AS z, perwt::HUGEINT * doubledup * student_aged AS v
FROM persons
JOIN classify_doubled_up USING (person_id, survey_year)
JOIN (SELECT person_id, n FROM person_groups) USING (person_id)
