-- Homeless students by race in every report.
-- uses: current_report_rows
SELECT agg_level, cds, school_year, page_id, area_name,
       max(students) FILTER (label = 'African American') AS african_american,
       max(students) FILTER (label = 'American Indian or Alaska Native') AS aian,
       max(students) FILTER (label = 'Asian') AS asian,
       max(students) FILTER (label = 'Filipino') AS filipino,
       max(students) FILTER (label = 'Hispanic or Latino') AS latino,
       max(students) FILTER (label = 'Pacific Islander') AS pacific_islander,
       max(students) FILTER (label = 'White') AS white,
       max(students) FILTER (label = 'Two or More Races') AS two_or_more,
       max(students) FILTER (label = 'Not Reported') AS not_reported
FROM (
    SELECT * FROM current_report_rows
    QUALIFY row_number() OVER (PARTITION BY page_id, label ORDER BY row_no) = 1
)
GROUP BY ALL
