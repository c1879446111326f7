-- Doubled-up people per doubled-up person of school age, in each identified county.
-- uses: doubled_up_estimates
SELECT survey_year, countyfip, race_comb, mult, mult_se
FROM doubled_up_estimates
WHERE countyfip <> 0
