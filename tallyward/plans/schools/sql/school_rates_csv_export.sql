-- Every school's absence rates, numbered in the order of the export.
-- uses: absenteeism_panel
SELECT row_number() OVER (
           ORDER BY county_name, school_name, cds_code, academic_year,
           reporting_category) AS row_no, *
FROM (
    SELECT county_name, school_name, cds_code, academic_year, reporting_category,
           nullif(coalesce(sum(absent_count), 0) / coalesce(sum(eligible_count), 0), 'NaN') AS rate
    FROM absenteeism_panel
    GROUP BY ALL
)
