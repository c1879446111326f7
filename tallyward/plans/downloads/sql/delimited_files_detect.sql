-- Each download's separator, columns, and good and bad lines.
-- uses: file_lines
SELECT file_id, separator, coalesce(len(header), 0)::INT AS column_count,
       count(*) FILTER (good) AS good_lines, count(*) FILTER (line_no > 0 AND NOT good) AS bad_lines
FROM raw_files LEFT JOIN file_lines USING (file_id)
GROUP BY ALL
