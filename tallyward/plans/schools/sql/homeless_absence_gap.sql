-- The absence rates of homeless and of housed students in the same schools.
WITH figures AS (
    SELECT *, printf('%02d%05d%07d', county_code, district_code, school_code) AS cds_code
    FROM absenteeism
    WHERE aggregate_level = 'S'
    QUALIFY row_number() OVER (
        PARTITION BY academic_year, cds_code, reporting_category
        ORDER BY loaded_at DESC, absent_count DESC NULLS LAST, eligible_count DESC NULLS LAST) = 1
)
SELECT academic_year, cds_code[:2] AS county_cds, count(*) AS schools,
       sum(part.eligible_count)::BIGINT AS homeless_eligible,
       sum(part.absent_count) / nullif(homeless_eligible, 0) AS homeless_rate,
       (sum(whole.absent_count) - sum(part.absent_count))
           / nullif(sum(whole.eligible_count) - homeless_eligible, 0) AS housed_rate,
       homeless_rate - housed_rate AS gap
FROM figures AS whole JOIN figures AS part USING (academic_year, cds_code)
WHERE whole.reporting_category = 'TA' AND part.reporting_category = 'SH'
  AND part.eligible_count <= whole.eligible_count AND part.absent_count <= whole.absent_count
GROUP BY academic_year, county_cds
