-- Doubled-up people per doubled-up person of school age, statewide.
-- uses: doubled_up_estimates
SELECT survey_year, race_comb, mult, mult_se FROM doubled_up_estimates WHERE countyfip IS NULL
