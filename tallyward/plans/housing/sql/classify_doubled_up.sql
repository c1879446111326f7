-- Who is doubled up, and in which category.
-- uses: adjusted_poverty, doubled_up_categories, person_groups
SELECT person_id, survey_year, race_comb, student_aged,
       (poverty_adj <= 125 AND poverty_head_adj <= 125)::INT AS poor,
       (poor AND middle_generation)::INT AS du1,
       (poor AND younger_relative)::INT AS du2,
       (poor AND grandchild)::INT AS du3,
       (poor AND married_child)::INT AS du4,
       (poor AND non_relative)::INT AS du5,
       (poor AND single_adult_child)::INT AS du6,
       (poor AND older_relative)::INT AS du7,
       (1 IN (du1, du2, du3, du4, du5, du6, du7))::INT AS doubledup
FROM persons
JOIN adjusted_poverty USING (person_id)
JOIN doubled_up_categories USING (person_id)
JOIN person_groups USING (person_id)
