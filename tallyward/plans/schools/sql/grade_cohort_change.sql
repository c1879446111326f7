-- Each district's grades beside the next grade one year later.
WITH grades AS (
    SELECT cds_code[:7] AS cd_code, file_year, if(name = 'kdgn', '0', name[4:])::INT AS grade_no,
           coalesce(sum(students), 0)::BIGINT AS enrolled
    FROM enrollment UNPIVOT INCLUDE NULLS (students FOR name IN (COLUMNS('^(kdgn|gr_)')))
    GROUP BY ALL
)
SELECT earlier.*, later.enrolled AS next_enrolled,
       later.enrolled / nullif(earlier.enrolled, 0) AS retention
FROM grades AS earlier
JOIN grades AS later
  ON later.cd_code = earlier.cd_code
 AND later.file_year = earlier.file_year + 1
 AND later.grade_no = earlier.grade_no + 1
