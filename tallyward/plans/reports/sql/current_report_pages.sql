-- The newest usable page of each report.
-- uses: html_table_cells
SELECT agg_level, cds, school_year, page_id, fetched_at, area_name, fetches, usable_fetches
FROM (
    SELECT *, coalesce(http_status = 200 AND kinds = 2, false) AS usable,
           count(*) OVER report AS fetches,
           (sum(usable::INT) OVER report)::BIGINT AS usable_fetches
    FROM report_pages
    LEFT JOIN (
        SELECT page_id, count(DISTINCT table_kind) AS kinds,
               first(cell_text ORDER BY row_no, col_no) FILTER (table_kind = 'totals') AS area_name
        FROM html_table_cells
        GROUP BY page_id
    ) USING (page_id)
    WINDOW report AS (PARTITION BY agg_level, cds, school_year)
)
WHERE usable
QUALIFY row_number() OVER (
    PARTITION BY agg_level, cds, school_year ORDER BY fetched_at DESC, page_id DESC) = 1
