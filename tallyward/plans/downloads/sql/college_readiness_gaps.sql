-- Graduation and career-readiness rates per county and student group, against all students.
-- uses: file_lines
WITH picked AS (
    SELECT dataset, file_year, file_id, line_no,
           ['cds', 'pupil_group', 'cohort', if(dataset = 'career', 'prepared', 'graduates')] AS wanted,
           [trim(fields[list_position(header, name)], ' ') FOR name IN wanted] AS texts
    FROM file_lines
    WHERE dataset IN ('graduation', 'career') AND good AND list_has_all(header, wanted)
), current AS (
    SELECT picked.dataset, picked.file_year, texts[1] AS cds, texts[2] AS pupil_group,
           [nullif(regexp_extract(replace(text, ',', ''), '^[0-9]{1,9}$'), '')::BIGINT
            FOR text IN texts[3:]] AS counts,
           list_count(counts) = 2 AS published
    FROM picked JOIN raw_files USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY picked.dataset, picked.file_year, cds, pupil_group
        ORDER BY fetched_at DESC, file_id DESC, line_no) = 1
), sums AS (
    SELECT dataset, file_year, cds[:2] AS county_cds, pupil_group, count(*) AS schools,
           count(*) FILTER (NOT published) AS hidden_schools,
           sum(if(published, counts[1], 0))::BIGINT AS cohort,
           sum(if(published, counts[2], 0))::BIGINT AS achieved
    FROM current
    GROUP BY ALL
)
SELECT *, achieved / nullif(cohort, 0) AS rate,
       rate / nullif(max(rate) FILTER (pupil_group = 'ALL') OVER county, 0) AS relative_rate
FROM sums
WINDOW county AS (PARTITION BY dataset, file_year, county_cds)
