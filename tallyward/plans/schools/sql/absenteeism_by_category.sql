-- The pooled absence rate of every category.
-- uses: absenteeism_panel
SELECT academic_year, reporting_category,
       coalesce(sum(absent_count), 0)::BIGINT AS absent_total,
       coalesce(sum(eligible_count), 0)::BIGINT AS eligible_total,
       nullif(absent_total / eligible_total, 'NaN') AS rate
FROM absenteeism_panel
GROUP BY academic_year, reporting_category
