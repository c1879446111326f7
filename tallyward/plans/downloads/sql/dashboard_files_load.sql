-- The columns of the dashboard downloads, with their types.
-- uses: file_lines
WITH renamed AS (
    SELECT *, [regexp_replace(regexp_replace(name, '[^A-Za-z0-9_]', '.', 'g'), '^([0-9])', 'X\1')
               FOR name IN header] AS names,
           count(*) FILTER (good) OVER (PARTITION BY dataset) AS good_lines
    FROM file_lines
    WHERE dataset IN ('graduation', 'career', 'census_rates')
), cells AS (
    SELECT *, trim(fields[list_position(names, column_name)], ' ') AS text,
           CASE WHEN good AND text NOT IN ('', 'NA', '*') THEN text END AS value
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM renamed)
)
SELECT dataset, column_name,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '-?(0|[1-9][0-9]*)')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '-?(0|[1-9][0-9]*)(\.[0-9]+)?')) THEN 'double'
            ELSE 'string'
       END AS column_type,
       count(DISTINCT file_id) AS file_count, count(value) AS value_count,
       good_lines - count(value) AS missing_count
FROM cells
GROUP BY dataset, column_name, good_lines
