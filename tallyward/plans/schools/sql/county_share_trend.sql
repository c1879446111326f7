-- The Latino share beside each county's size and growth.
-- uses: county_sizes, county_group_share
SELECT whole.*, share AS latino_share
FROM county_sizes AS whole
JOIN county_group_share AS part
  ON part.file_year = whole.file_year AND part.county IS NOT DISTINCT FROM whole.county
WHERE ethnic_label = 'Latino'
