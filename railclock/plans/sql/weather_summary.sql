-- uses: weather_trips
SELECT
    measure,
    count(value) AS n_values,
    avg(value) AS mean,
    stddev_samp(value) AS stddev,
    min(value) AS min,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max
FROM weather_trips
UNPIVOT INCLUDE NULLS (
    value FOR measure IN (gust_kmh, max_c, min_c, rain_mm, snow_cm, visibility_km)
)
GROUP BY ALL
