-- Histograms of each group's shares, on the bins of the whole year.
-- uses: school_group_shares
WITH ranged AS (
    SELECT file_year, ethnic_label, x, min(x) OVER year AS lo, max(x) OVER year AS hi
    FROM school_group_shares
    WHERE x IS NOT NULL
    WINDOW year AS (PARTITION BY file_year)
)
SELECT file_year, ethnic_label, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 29 AS bin_center,
       count(*) FILTER (lo = hi OR ceil(29 * (x - lo) / (hi - lo) - 0.5) = bin_no) AS share_count
FROM (SELECT *, unnest(range(if(lo = hi, 1, 30))) AS bin_no FROM ranged)
GROUP BY ALL
