-- The estimate under the state's multiplier and under the county's own.
-- uses: tidy_student_counts, student_multipliers, county_multipliers, county_names
SELECT county, race, students, state_mult, county_mult,
       if(county_mult IS NULL, 'state', 'county') AS mult_source,
       students * state_mult AS state_estimate,
       if(county_mult IS NULL, state_estimate, students * county_mult) AS local_estimate
FROM tidy_student_counts
LEFT JOIN (
    SELECT race_comb AS race, mult AS state_mult
    FROM student_multipliers
    WHERE survey_year = 2021 AND isfinite(mult)
) USING (race)
LEFT JOIN (
    SELECT county, race_comb AS race, mult AS county_mult
    FROM county_multipliers JOIN county_names USING (countyfip)
    WHERE survey_year = 2021 AND isfinite(mult)
) USING (county, race)
WHERE county <> 'Marovia'
