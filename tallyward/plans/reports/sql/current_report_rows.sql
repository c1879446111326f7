-- The data rows of each current page's main table, with their label and homeless students.
-- uses: current_report_pages, report_rows
SELECT *, cells[1] AS label,
       nullif(regexp_extract(replace(cells[3], ',', ''), '^[0-9]{1,15}$'), '')::BIGINT AS students
FROM current_report_pages JOIN report_rows USING (page_id)
WHERE table_kind = 'main' AND row_no > 0
