-- The all-student absence rows beside each school's enrollment, and the rows of either without the other.
-- uses: absenteeism_panel
SELECT start_year, cds_code, eligible_count, enrolled,
       CASE WHEN in_absence AND in_enrollment THEN 'both'
            WHEN in_absence THEN 'absence'
            ELSE 'enrollment' END AS found_in
FROM (
    SELECT left(academic_year, 4) AS start_year, cds_code, eligible_count, true AS in_absence
    FROM absenteeism_panel
    WHERE reporting_category = 'TA'
)
FULL JOIN (
    SELECT file_year::VARCHAR AS start_year, cds_code,
           coalesce(sum(enr_total), 0)::BIGINT AS enrolled, true AS in_enrollment
    FROM enrollment
    GROUP BY file_year, cds_code
) USING (start_year, cds_code)
