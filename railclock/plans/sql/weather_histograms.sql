-- uses: regional_weather
WITH elevations AS (
    SELECT elevation_m FROM weather_obs WHERE elevation_m NOT IN (99.99, 999.9, 9999.9)
),
readings AS MATERIALIZED (
    SELECT measure, x
    FROM regional_weather
    UNPIVOT (x FOR measure IN (gust_kmh, max_c, min_c, rain_mm, snow_cm, visibility_km))
    UNION ALL
    SELECT 'elevation_all', elevation_m FROM elevations
    UNION ALL
    SELECT 'elevation_lowland', elevation_m FROM elevations WHERE elevation_m < 500
),
extents AS (
    SELECT
        measure,
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM readings
    GROUP BY ALL
),
placed AS (
    SELECT measure, x, least(49, floor(50 * (x - lo) / (hi - lo) + 1e-9))::INT AS bin_index
    FROM readings
    JOIN extents USING (measure)
)
SELECT
    measure,
    bin_index,
    lo + bin_index * (hi - lo) / 50 AS bin_lower,
    lo + (bin_index + 1) * (hi - lo) / 50 AS bin_upper,
    count(x) AS n_values
FROM (SELECT *, unnest(range(50))::INT AS bin_index FROM extents)
LEFT JOIN placed USING (measure, bin_index)
GROUP BY ALL
