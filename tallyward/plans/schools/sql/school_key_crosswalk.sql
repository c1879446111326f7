-- Padded and unpadded school keys.
SELECT county_code, district_code, school_code, plain_key, padded AS cds_code,
       nullif(count(plain_key) OVER (PARTITION BY plain_key), 0) AS plain_key_schools,
       coalesce(plain_key IN (SELECT cds_code FROM enrollment), false) AS plain_matches,
       coalesce(padded IN (SELECT cds_code FROM enrollment), false) AS padded_matches,
       school_names
FROM (
    SELECT county_code, district_code, school_code,
           printf('%d%d%d', county_code, district_code, school_code) AS plain_key,
           printf('%02d%05d%07d', county_code, district_code, school_code) AS padded,
           coalesce(string_agg(DISTINCT school_name, ' | ' ORDER BY school_name),
                    '') AS school_names
    FROM absenteeism
    WHERE aggregate_level = 'S'
    GROUP BY ALL
)
