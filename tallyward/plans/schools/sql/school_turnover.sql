-- Each county's change in students, by whether schools opened, closed or stayed.
WITH open_schools AS (
    SELECT cds_code, file_year, sum(enr_total) AS students FROM enrollment
    GROUP BY ALL
    HAVING students > 0
)
SELECT file_year, cds_code[:2] AS county_cds,
       sum(earlier)::BIGINT AS enrolled_before, sum(students)::BIGINT AS enrolled,
       count(*) - count(earlier) AS schools_opened, count(*) - count(students) AS schools_closed,
       sum(if(earlier IS NULL, students, 0))::BIGINT AS change_by_opening,
       -sum(if(students IS NULL, earlier, 0))::BIGINT AS change_by_closing,
       enrolled - enrolled_before - change_by_opening - change_by_closing AS change_within_schools
FROM open_schools
FULL JOIN (
    SELECT cds_code, file_year + 1 AS file_year, students AS earlier FROM open_schools
) USING (cds_code, file_year)
GROUP BY file_year, county_cds
HAVING enrolled_before IS NOT NULL AND enrolled IS NOT NULL
