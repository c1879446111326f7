-- Doubled-up people in each named county that has any, and in the state.
-- uses: doubled_up_estimates, county_names
SELECT survey_year, countyfip, county, race_comb, total, total_se
FROM doubled_up_estimates JOIN county_names USING (countyfip)
WHERE countyfip <> 0 AND total <> 0
UNION ALL
SELECT survey_year, countyfip, 'Marovia', race_comb, total, total_se
FROM doubled_up_estimates
WHERE countyfip IS NULL
