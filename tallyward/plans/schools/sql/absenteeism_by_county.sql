-- The pooled absence rate of all students per county.
-- uses: absenteeism_panel
SELECT academic_year, county_name,
       coalesce(sum(absent_count), 0)::BIGINT AS absent_total,
       coalesce(sum(eligible_count), 0)::BIGINT AS eligible_total,
       nullif(absent_total / eligible_total, 'NaN') AS rate
FROM absenteeism_panel
WHERE reporting_category = 'TA'
GROUP BY academic_year, county_name
