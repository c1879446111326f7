-- The counts that differ between the first and the newest usable page of a report.
-- uses: report_rows
WITH usable AS (
    SELECT page_id FROM report_rows WHERE row_no > 0 AND len(cells) > 0
    GROUP BY page_id
    HAVING count(DISTINCT table_kind) = 2
), counts AS (
    SELECT page_id, cells[1] AS label, first(replace(cells[3], ',', '') ORDER BY row_no) AS text
    FROM report_rows
    WHERE table_kind = 'main' AND row_no > 0
    GROUP BY ALL
), history AS (
    SELECT *, nullif(regexp_extract(text, '^[0-9]{1,15}$'), '')::BIGINT AS students
    FROM (
        SELECT *,
               unnest(['african_american', 'aian', 'asian', 'filipino', 'latino',
                       'pacific_islander', 'white', 'two_or_more', 'not_reported']) AS race,
               unnest(['African American', 'American Indian or Alaska Native', 'Asian', 'Filipino',
                       'Hispanic or Latino', 'Pacific Islander', 'White', 'Two or More Races',
                       'Not Reported']) AS label
        FROM report_pages JOIN usable USING (page_id)
        WHERE http_status = 200
    )
    LEFT JOIN counts USING (page_id, label)
)
SELECT agg_level, cds, school_year, race,
       first(students ORDER BY fetched_at, page_id) AS first_count,
       last(students ORDER BY fetched_at, page_id) AS newest_count,
       newest_count - first_count AS change, max(fetched_at) AS fetched_at
FROM history
GROUP BY agg_level, cds, school_year, race
HAVING first_count IS DISTINCT FROM newest_count
