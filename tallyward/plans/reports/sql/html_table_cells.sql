-- Every data cell of the report tables, with its header.
-- uses: report_rows
SELECT page_id, table_kind, body.row_no, col_no, header.cells[col_no] AS header_text, cell_text
FROM (
    SELECT *, generate_subscripts(cells, 1)::INT AS col_no, unnest(cells) AS cell_text
    FROM report_rows
    WHERE row_no > 0
) AS body
JOIN (SELECT * FROM report_rows WHERE row_no = 0) AS header USING (page_id, table_kind)
