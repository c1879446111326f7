-- School sizes per year, the last year in its cleaned second edition.
SELECT 'enrollment_' || file_year AS table_name, cds_code, edition, count(*) AS source_rows,
       coalesce(sum(enr_total), 0)::BIGINT AS enrolled
FROM (
    SELECT *, 1 AS edition FROM enrollment WHERE file_year < (SELECT max(file_year) FROM enrollment)
    UNION ALL
    SELECT DISTINCT *, 2 FROM enrollment WHERE file_year = (SELECT max(file_year) FROM enrollment)
)
GROUP BY ALL
HAVING edition = 1 OR enrolled <> 0
