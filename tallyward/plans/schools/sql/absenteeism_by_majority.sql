-- The pooled absence rate by the ethnic majority of the school.
-- uses: absenteeism_panel
WITH shares AS (
    SELECT file_year, cds_code, ethnic,
           sum(count(*) - count(enr_total)) OVER place = 0
               AND sum(enr_total) / nullif(sum(sum(enr_total)) OVER place, 0) > 0.5 AS leads
    FROM enrollment
    GROUP BY file_year, cds_code, ethnic
    WINDOW place AS (PARTITION BY file_year, cds_code)
), labels AS (
    SELECT file_year, cds_code, min(ethnic) FILTER (leads) AS code,
           CASE WHEN code IS NULL THEN 'Mixed'
                WHEN code >= 0
                     THEN ['Unknown', 'AIAN', 'Asian', 'PI', 'Filipino', 'Latino', 'Black',
                                     'White', 'None', 'Bi/Multiracial'][code::BIGINT + 1]
           END AS label
    FROM shares
    GROUP BY file_year, cds_code
)
SELECT academic_year, coalesce(label, 'Unmatched') AS majority,
       count(DISTINCT panel.cds_code) AS schools,
       coalesce(sum(absent_count), 0)::BIGINT AS absent_total,
       coalesce(sum(eligible_count), 0)::BIGINT AS eligible_total,
       nullif(absent_total / eligible_total, 'NaN') AS rate
FROM absenteeism_panel AS panel
LEFT JOIN labels ON labels.cds_code = panel.cds_code AND file_year::VARCHAR = academic_year[:4]
WHERE reporting_category = 'TA'
GROUP BY academic_year, majority
