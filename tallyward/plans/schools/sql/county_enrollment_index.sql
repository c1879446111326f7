-- The growth of large counties.
-- uses: county_sizes
SELECT * FROM county_sizes WHERE enrolled > 10000
