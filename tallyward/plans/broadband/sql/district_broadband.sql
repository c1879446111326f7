-- The district rows with their code's mean speeds.
-- uses: district_mean_speeds
SELECT object_id, cd_code, district_name, overlap_area, avg_dn, avg_up
FROM districts JOIN district_mean_speeds USING (cd_code)
