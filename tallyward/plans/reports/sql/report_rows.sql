-- The rows of both report tables as lists of cell texts, the header being row 0. Patterns do for
-- pages whose report tables close their cells, hold no other table and use common entities.
WITH tables AS (
    SELECT page_id, table_kind,
           regexp_extract(
               regexp_replace(html, '<!--.*?-->|<script.*?</script>', '', 'gis'),
               '(?i:<table)[^>]* id=["'']ContentPlaceHolder1_grdHmlsEnrByDT' || suffix
                   || '["''](.*?)(?i:</table>)', 1, 's') AS markup
    FROM (
        SELECT *, unnest(['main', 'totals']) AS table_kind, unnest(['', 'Totals']) AS suffix
        FROM report_pages
    )
), cells AS (
    SELECT page_id, table_kind, row_no,
           [regexp_replace(cell, '<("[^"]*"|[^>])*>', '', 'g')
            FOR cell IN regexp_extract_all(markup, '<t[dh][ >].*?</t[dh]>', 0, 'is')] AS texts
    FROM (
        SELECT page_id, table_kind, generate_subscripts(rows, 1) - 1 AS row_no,
               unnest(rows) AS markup
        FROM (SELECT *, regexp_extract_all(markup, '<tr[ >].*?</tr>', 0, 'is') AS rows FROM tables)
    )
)
SELECT page_id, table_kind, row_no::INT AS row_no,
       [trim(array_to_string(
            [CASE WHEN piece LIKE '&#x%;' THEN chr(('0' || piece[3:-2])::INT)
                  WHEN piece LIKE '&#%;' THEN chr(piece[3:-2]::INT)
                  ELSE coalesce(MAP {'&amp;': '&', '&quot;': '"', '&lt;': '<', '&gt;': '>',
                                     '&nbsp;': chr(160)}[piece], piece)
             END FOR piece IN regexp_extract_all(text, '&#?\w+;|[^&]+|&') || ['']], ''),
            ' ' || chr(9) || chr(10) || chr(13) || chr(160))
        FOR text IN texts] AS cells
FROM cells
