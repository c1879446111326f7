-- Homeless students in the seven census groups.
-- uses: homeless_counts
SELECT county, race, students
FROM (
    SELECT county, african_american AS "Black", aian AS "AIAN", latino AS "Latino",
           white AS "White",
           two_or_more AS "Two or More", not_reported AS "Other",
           nullif(list_sum([asian, filipino, pacific_islander]), 0)::BIGINT AS "AAPI"
    FROM homeless_counts
    QUALIFY row_number() OVER (PARTITION BY county ORDER BY cds, agg_level) = 1
) UNPIVOT (students FOR race IN (COLUMNS(* EXCLUDE county)))
