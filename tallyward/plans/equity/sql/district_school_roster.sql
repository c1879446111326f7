-- Every mapped district with its schools of each year, or once with nulls.
SELECT cd_code, district_name, file_year, cds_code, school, enrolled
FROM (SELECT cd_code, max(district_name) AS district_name FROM districts GROUP BY ALL)
LEFT JOIN (
    SELECT file_year, cds_code, max(school) AS school, coalesce(sum(enr_total), 0)::BIGINT AS enrolled
    FROM enrollment
    GROUP BY ALL
) ON cd_code = left(cds_code, 7)
