-- The census export as numbers, one row per county and race.
SELECT county,
       unnest(['White', 'Black', 'AIAN', 'Other', 'Two or More', 'Latino', 'AAPI']) AS race,
       unnest(numbers[1:6] || [numbers[7] + numbers[8]]) AS total
FROM (
    SELECT replace(area_label, ' County, Marovia', '') AS county,
           [nullif(regexp_extract(replace(cell, ',', ''), '^ *([0-9]{1,15}) *$', 1), '')::BIGINT
            FOR cell IN [white, black, aian, other_race, two_or_more, latino, asian,
                         pacific_islander]
           ] AS numbers
    FROM county_population
    QUALIFY row_number() OVER (PARTITION BY county ORDER BY area_label) = 1
)
