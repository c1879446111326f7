-- The group that holds more than half of a school.
-- uses: school_group_shares
SELECT file_year, cds_code, school, enrolled,
       if(bool_or(x > 0.5 AND ethnic IS NOT NULL),
          first(ethnic_label ORDER BY ethnic) FILTER (x > 0.5), 'Mixed') AS majority
FROM school_group_shares
GROUP BY ALL
