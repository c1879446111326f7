-- Homeless students per thousand enrolled.
-- uses: homeless_counts_by_race, enrollment_with_totals
SELECT agg_level, cds, school_year, ethnic, students, enrolled,
       1000 * students / nullif(enrolled, 0) AS per_thousand
FROM homeless_counts_by_race
JOIN enrollment_with_totals
  ON area_level = agg_level AND area_code = cds AND file_year::VARCHAR = school_year[:4]
 AND ethnic = list_position(['not_reported', 'aian', 'asian', 'pacific_islander', 'filipino',
                             'latino',
                             'african_american', 'white', NULL, 'two_or_more'], race) - 1
WHERE agg_level <> 'state'
