-- The pooled absence rate per grade band.
-- uses: absenteeism_by_category
SELECT academic_year, reporting_category,
       make_date(nullif(regexp_extract(academic_year, '^[1-9][0-9]{3}'), '')::INT, 1,
                 1) AS year_start,
       absent_total, eligible_total, rate
FROM absenteeism_by_category
WHERE reporting_category IN ('GRKN', 'GR13', 'GR46', 'GR78', 'GR912')
