-- School absence rows with full codes and current category names.
SELECT academic_year, printf('%02d%05d%07d', county_code, district_code, school_code) AS cds_code,
       county_name, school_name,
       if(reporting_category = 'GRK', 'GRKN', reporting_category) AS reporting_category,
       eligible_count, absent_count
FROM absenteeism
WHERE aggregate_level = 'S'
