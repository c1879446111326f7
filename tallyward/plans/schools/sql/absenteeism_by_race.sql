-- The pooled absence rate per race.
-- uses: absenteeism_by_category
SELECT * FROM absenteeism_by_category WHERE regexp_full_match(reporting_category, 'R[BIAFHDPTW]')
