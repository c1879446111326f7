-- Each ethnic code's share x of its school, and the school's students.
SELECT file_year, cds_code, school, ethnic,
       CASE WHEN ethnic >= 0 THEN ['Unknown', 'AIAN', 'Asian', 'PI', 'Filipino', 'Latino', 'Black',
                                   'White', 'None', 'Bi/Multiracial'][ethnic::BIGINT + 1]
       END AS ethnic_label,
       CASE WHEN sum(count(*) - count(enr_total)) OVER place = 0
            THEN sum(sum(enr_total)) OVER place
       END::BIGINT AS enrolled,
       sum(enr_total) / nullif(enrolled, 0) AS x
FROM enrollment
GROUP BY file_year, cds_code, school, ethnic
WINDOW place AS (PARTITION BY file_year, cds_code, school)
