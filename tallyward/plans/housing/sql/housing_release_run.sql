-- The rows and null cells of the six tables of a release.
-- uses: doubled_up_counts, student_multipliers, county_multipliers
-- uses: homeless_counts, dwelling_shares, estimate_homeless
WITH outputs (output_name, cells) AS (
    SELECT 'doubled_up_counts', to_json(t) FROM doubled_up_counts AS t
    UNION ALL SELECT 'student_multipliers', to_json(t) FROM student_multipliers AS t
    UNION ALL SELECT 'county_multipliers', to_json(t) FROM county_multipliers AS t
    UNION ALL SELECT 'homeless_counts', to_json(t) FROM homeless_counts AS t
    UNION ALL SELECT 'dwelling_shares', to_json(t) FROM dwelling_shares AS t
    UNION ALL SELECT 'estimate_homeless', to_json(t) FROM estimate_homeless AS t
)
SELECT output_name, count(cells) AS row_count,
       coalesce(sum(len(regexp_extract_all(cells, '":null'))), 0)::BIGINT AS null_cells
FROM (
    SELECT unnest(['doubled_up_counts', 'student_multipliers', 'county_multipliers',
                   'homeless_counts', 'dwelling_shares', 'estimate_homeless']) AS output_name
)
LEFT JOIN outputs USING (output_name)
GROUP BY output_name
