-- The rows that break each quality rule, per year.
SELECT file_year, count(*) AS row_count,
       count(*) FILTER (NOT regexp_full_match(cds_code, '[0-9]{14}')) AS bad_code,
       count(*) FILTER (ethnic IS NULL OR ethnic NOT IN (0, 1, 2, 3, 4, 5, 6, 7, 9)) AS bad_ethnic,
       count(*) FILTER (enr_total IS NULL OR list_count(grades) < 15) AS missing_count,
       count(*) FILTER (list_count(grades) = 15 AND list_sum(grades) <> enr_total) AS wrong_total,
       count(*) - count(DISTINCT whole_row) AS exact_repeats,
       count(DISTINCT whole_row) - count(DISTINCT (cds_code, ethnic, gender))
           AS conflicting_versions
FROM (
    SELECT *, e AS whole_row, list_value(*COLUMNS('^(kdgn|gr_|ungr_)')) AS grades
    FROM enrollment AS e
)
GROUP BY file_year
