-- Enrollment, absence, homelessness and broadband of each district in 2020-21.
-- uses: absenteeism_panel, homeless_group_share, district_mean_speeds
SELECT cd_code, enrolled, latino / nullif(enrolled, 0) AS latino_share, absence_rate,
       homeless_students, homeless_students / nullif(enrolled, 0) AS homeless_rate, avg_dn, avg_up
FROM (SELECT DISTINCT cd_code FROM districts)
LEFT JOIN (
    SELECT cds_code[:7] AS cd_code, coalesce(sum(enr_total), 0)::BIGINT AS enrolled,
           coalesce(sum(enr_total) FILTER (ethnic = 5), 0) AS latino
    FROM enrollment
    WHERE file_year = 2020
    GROUP BY ALL
) USING (cd_code)
LEFT JOIN (
    SELECT cds_code[:7] AS cd_code,
           coalesce(sum(absent_count), 0) / nullif(sum(eligible_count), 0) AS absence_rate
    FROM absenteeism_panel
    WHERE academic_year = '2020-21' AND reporting_category = 'TA'
    GROUP BY ALL
) USING (cd_code)
LEFT JOIN (
    SELECT cds AS cd_code, total AS homeless_students
    FROM homeless_group_share
    WHERE agg_level = 'district' AND school_year = '2020-21'
) USING (cd_code)
LEFT JOIN district_mean_speeds USING (cd_code)
