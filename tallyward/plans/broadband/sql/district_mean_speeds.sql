-- Area-weighted speeds per district code.
-- uses: overlay_pieces
SELECT cd_code, count(*) AS pair_count, sum(area) AS overlap_area,
       nullif(sum(area * coalesce(max_ad_dn, 'NaN')) / sum(area), 'NaN') AS avg_dn,
       nullif(sum(area * coalesce(max_ad_up, 'NaN')) / sum(area), 'NaN') AS avg_up
FROM overlay_pieces
GROUP BY cd_code
