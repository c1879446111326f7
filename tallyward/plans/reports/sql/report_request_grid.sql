-- Every report to request, and how far its fetch has come.
WITH areas AS (
    SELECT 'state' AS agg_level, '00' AS cds
    UNION SELECT 'county', printf('%02d', range) FROM range(1, 59)
    UNION SELECT 'district', cds_code[:7] FROM enrollment
    UNION SELECT 'school', cds_code FROM enrollment
)
SELECT agg_level, cds, school_year,
       format('https://reports.example/homeless?cds={}&agglevel={}&year={}', cds, agg_level,
              school_year) AS url,
       count(page_id) AS attempts,
       CASE WHEN bool_or(http_status = 200 AND html IS NOT NULL) THEN 'done'
            WHEN attempts > 0 THEN 'failed'
            ELSE 'pending'
       END AS fetch_state
FROM (
    SELECT *, unnest(['2016-17', '2017-18', '2018-19', '2020-21', '2022-23']) AS school_year
    FROM areas
)
LEFT JOIN report_pages USING (agg_level, cds, school_year)
GROUP BY agg_level, cds, school_year
