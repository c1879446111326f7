-- The pooled absence rate by the speed tier of the district.
-- uses: absenteeism_panel, district_mean_speeds
SELECT academic_year,
       CASE WHEN avg_dn IS NULL THEN 'unknown'
            WHEN round(avg_dn, 3) < 25 THEN 'under_25'
            WHEN round(avg_dn, 3) < 100 THEN '25_to_100'
            ELSE '100_and_up'
       END AS speed_tier,
       count(DISTINCT cds_code[:7]) AS district_count,
       coalesce(sum(absent_count), 0)::BIGINT AS absent_total,
       coalesce(sum(eligible_count), 0)::BIGINT AS eligible_total,
       nullif(absent_total / eligible_total, 'NaN') AS rate
FROM absenteeism_panel LEFT JOIN district_mean_speeds ON cd_code = cds_code[:7]
WHERE reporting_category = 'TA'
GROUP BY academic_year, speed_tier
