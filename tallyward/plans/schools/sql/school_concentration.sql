-- A histogram of each school's largest share.
-- uses: school_group_shares
WITH largest AS (
    SELECT file_year, max(x) AS top, min(max(x)) OVER year AS lo, max(max(x)) OVER year AS hi
    FROM school_group_shares
    WHERE x IS NOT NULL
    GROUP BY file_year, cds_code, school
    WINDOW year AS (PARTITION BY file_year)
)
SELECT file_year, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 29 AS bin_center,
       count(*) FILTER (lo = hi OR ceil(29 * (top - lo) / (hi - lo) - 0.5) = bin_no) AS schools
FROM (SELECT *, unnest(range(if(lo = hi, 1, 30))) AS bin_no FROM largest)
GROUP BY ALL
