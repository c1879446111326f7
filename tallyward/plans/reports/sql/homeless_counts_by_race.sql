-- The report panel with one row per count, missing ones included.
-- uses: homeless_counts_panel
SELECT agg_level, cds, school_year, race, students
FROM homeless_counts_panel
UNPIVOT INCLUDE NULLS (students FOR race IN (
    african_american, aian, asian, filipino, latino, pacific_islander, white, two_or_more,
    not_reported))
