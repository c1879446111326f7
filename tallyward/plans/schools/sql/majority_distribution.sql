-- Schools per majority label.
-- uses: school_majority
SELECT file_year, majority, count(*) AS schools,
       count(*) / sum(count(*)) OVER (PARTITION BY file_year) AS share
FROM school_majority
GROUP BY file_year, majority
QUALIFY majority IS NOT NULL
