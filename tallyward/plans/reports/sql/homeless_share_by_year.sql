-- The pooled Latino percentage of homeless students.
-- uses: homeless_group_share
SELECT *, latino * 100 / nullif(total, 0) AS percentage
FROM (
    SELECT school_year, agg_level, count(*) AS areas,
           coalesce(sum(latino), 0)::BIGINT AS latino, sum(total)::BIGINT AS total
    FROM homeless_group_share
    GROUP BY ALL
)
