-- uses: weather_trips
WITH factors(factor, edges) AS (
    VALUES
        ('snow_cm', [0, 1, 20, 100]),
        ('rain_mm', [0, 5, 10, 15]),
        ('visibility_km', [0, 10, 11, 12, 13, 14, 15]),
        ('gust_kmh', [0, 30, 40, 50, 60, 70, 80]),
        ('max_c', [0, 5, 10, 15, 20, 25, 30, 35]),
        ('min_c', [-15, -5, 0, 5, 10, 15])
),
bins AS (SELECT factor, unnest(edges) AS bin_lower, unnest(edges[2:]) AS bin_upper FROM factors),
readings AS (
    UNPIVOT (
        SELECT
            arr_delay, gust_kmh, max_c, min_c,
            coalesce(snow_cm, 0) AS snow_cm,
            coalesce(rain_mm, 0) AS rain_mm,
            coalesce(visibility_km, 0) AS visibility_km
        FROM weather_trips
    ) ON COLUMNS(* EXCLUDE (arr_delay)) INTO NAME measure VALUE reading
)
SELECT
    factor,
    bin_lower,
    count(arr_delay) AS n_trips,
    avg(arr_delay) AS mean_delay,
    median(arr_delay) AS median_delay,
    avg((arr_delay >= 5)::INT) AS late_rate_5,
    avg((arr_delay >= 10)::INT) AS late_rate_10,
    avg((arr_delay >= 15)::INT) AS late_rate_15,
    avg((arr_delay >= 30)::INT) AS late_rate_30,
    avg((arr_delay >= 60)::INT) AS late_rate_60
FROM bins
LEFT JOIN readings
    ON measure = factor AND reading >= bin_lower AND reading < coalesce(bin_upper, 'inf'::DOUBLE)
GROUP BY ALL
