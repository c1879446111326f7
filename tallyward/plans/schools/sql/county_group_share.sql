-- Each ethnic group's share of a county's students.
-- uses: enrollment_panel, county_sizes
SELECT part.*, nullif(part.enrolled / whole.enrolled, 'NaN') AS share
FROM (
    SELECT year_tag::INT AS file_year, county, ethnic_label,
           CASE WHEN count(enr_total) = count(*) THEN sum(enr_total)::BIGINT END AS enrolled
    FROM enrollment_panel
    GROUP BY ALL
) AS part
JOIN county_sizes AS whole
  ON part.file_year = whole.file_year AND part.county IS NOT DISTINCT FROM whole.county
