-- Over-representation among homeless and doubled-up people.
-- uses: estimate_homeless
SELECT race, county, estimated_prop / total_prop AS homeless_ratio,
       doubledup_prop / total_prop AS doubledup_ratio,
       10000 * estimated_total / total AS per_10000,
       row_number() OVER (PARTITION BY race ORDER BY round(homeless_ratio, 6) DESC,
                          county)::INT AS county_rank
FROM estimate_homeless
WHERE county <> 'Marovia' AND total_prop > 0 AND estimated_prop IS NOT NULL
