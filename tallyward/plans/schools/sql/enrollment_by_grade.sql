-- Students per year and grade.
SELECT file_year, upper(name) AS grade,
       CASE WHEN count(students) = count(*) THEN sum(students)::BIGINT END AS enrolled
FROM enrollment UNPIVOT INCLUDE NULLS (students FOR name IN (COLUMNS('^(kdgn|gr_)')))
GROUP BY ALL
