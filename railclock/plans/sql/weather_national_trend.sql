-- uses: weather_monthly_by_region
SELECT
    obs_year,
    month,
    measure,
    count(x) AS n_regions,
    avg(x) AS mean_value,
    avg(x) - 1.96 * stddev_samp(x) / sqrt(count(x)) AS band_low,
    avg(x) + 1.96 * stddev_samp(x) / sqrt(count(x)) AS band_high
FROM weather_monthly_by_region
UNPIVOT INCLUDE NULLS (x FOR measure IN (max_c, rain_mm, gust_kmh, snow_cm))
GROUP BY ALL
