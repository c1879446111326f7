-- Students by ethnic code at four levels.
SELECT *,
       enrolled
           / nullif(sum(enrolled) OVER (PARTITION BY file_year, area_level, area_code), 0) AS share
FROM (
    SELECT file_year, area_level, area_code, ethnic, coalesce(sum(enr_total), 0)::BIGINT AS enrolled
    FROM (
        SELECT *, unnest(['school', 'district', 'county', 'state']) AS area_level,
               unnest([cds_code, cds_code[:7], cds_code[:2], '00']) AS area_code
        FROM enrollment
    )
    GROUP BY ALL
)
