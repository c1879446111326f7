-- Households, and those that host someone doubled up, by county and tenure.
-- uses: weighted_persons
SELECT survey_year, countyfip, ownershp, count(*) AS sample_size, sum(hhwt)::BIGINT AS households,
       sum(if(guests > 0, hhwt, 0))::BIGINT AS hosting,
       sum(if(young_guests > 0, hhwt, 0))::BIGINT AS hosting_children,
       sum(if(guests = 0 AND unknown > 0, hhwt, 0))::BIGINT AS undetermined
FROM persons
JOIN (
    SELECT serial, count(*) FILTER (doubledup = 1) AS guests,
           count(*) FILTER (doubledup = 1 AND student_aged = 1) AS young_guests,
           count(*) - count(doubledup) AS unknown
    FROM weighted_persons
    GROUP BY serial
) USING (serial)
WHERE pernum = 1 AND ownershp <> 0
GROUP BY ALL
