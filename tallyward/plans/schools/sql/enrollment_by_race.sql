-- Students per year and ethnic group.
-- uses: enrollment_panel
SELECT year_tag::INT AS file_year, ethnic_label,
       CASE WHEN count(enr_total) = count(*) THEN sum(enr_total)::BIGINT END AS enrolled
FROM enrollment_panel
GROUP BY ALL
