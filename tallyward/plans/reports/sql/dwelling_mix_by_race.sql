-- The dwelling percentages, weighted by homeless students.
-- uses: current_report_rows
SELECT agg_level, school_year, label AS race_label, dwelling_no, count(*) AS cell_count,
       sum(weight)::BIGINT AS students,
       sum(weight * TRY_CAST(rtrim(cells[dwelling_no + 3], '%') AS DOUBLE))
           / sum(weight) AS mean_percent
FROM (SELECT *, students AS weight, unnest([1, 2, 3, 4, 5]) AS dwelling_no FROM current_report_rows)
WHERE weight > 0 AND regexp_full_match(cells[dwelling_no + 3], '[0-9]+(\.[0-9]+)?%')
GROUP BY ALL
