-- A least-squares line per school and group, from exact sums. t counts years from the forecast.
SELECT cds_code, ethnic, years_used, forecast_year,
       if(abs(rise) < 1e-6, 0, rise) AS slope, if(level < 1e-6, 0, level) AS forecast
FROM (
    SELECT cds_code, ethnic, forecast_year, count(*)::INT AS years_used,
           coalesce((count(*) * sum(t * y) - sum(t) * sum(y))
                    / nullif(count(*) * sum(t * t) - sum(t) * sum(t), 0), 0) AS rise,
           (sum(y) - rise * sum(t)) / count(*) AS level
    FROM (
        SELECT cds_code, ethnic, forecast_year, file_year - forecast_year AS t, sum(enr_total) AS y
        FROM (SELECT *, max(file_year) OVER () + 1 AS forecast_year FROM enrollment)
        GROUP BY ALL
        HAVING count(enr_total) = count(*)
    )
    GROUP BY cds_code, ethnic, forecast_year
)
