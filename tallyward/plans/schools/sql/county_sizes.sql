-- Students per year and county, relative to the county's first year.
SELECT *,
       nullif(enrolled / first_value(enrolled) OVER (PARTITION BY county ORDER BY file_year), 'NaN')
           AS enrollment_index
FROM (
    SELECT file_year, county,
           CASE WHEN count(enr_total) = count(*) THEN sum(enr_total)::BIGINT END AS enrolled
    FROM enrollment
    GROUP BY ALL
)
