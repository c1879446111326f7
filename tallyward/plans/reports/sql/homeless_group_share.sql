-- The Latino share of each report's homeless students.
-- uses: homeless_counts_panel
SELECT agg_level, cds, school_year, area_name, latino,
       list_sum([0, african_american, aian, asian, filipino, latino, pacific_islander, white,
                 two_or_more, not_reported])::BIGINT AS total,
       latino / nullif(total, 0) AS latino_share,
       latino * 100 / nullif(total, 0) AS latino_percent
FROM homeless_counts_panel
