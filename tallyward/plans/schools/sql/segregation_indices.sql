-- Latino-White dissimilarity and Latino isolation per district.
WITH by_school AS (
    SELECT file_year, cds_code, cds_code[:7] AS cd_code, sum(enr_total) AS t,
           sum(if(ethnic = 5, enr_total, 0)) AS l, sum(if(ethnic = 7, enr_total, 0)) AS w
    FROM enrollment
    WHERE enr_total > 0
    GROUP BY ALL
)
SELECT file_year, cd_code, count(*) AS schools, all_l::BIGINT AS latino, all_w::BIGINT AS white,
       sum(abs(l * all_w - w * all_l)) / nullif(2 * all_l * all_w, 0) AS dissimilarity,
       sum(l * l / t) / nullif(all_l, 0) AS latino_isolation
FROM (
    SELECT *, sum(l) OVER district AS all_l, sum(w) OVER district AS all_w
    FROM by_school
    WINDOW district AS (PARTITION BY file_year, cd_code)
)
GROUP BY file_year, cd_code, all_l, all_w
