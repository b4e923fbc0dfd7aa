SELECT *
FROM (
    SELECT
        obs_date,
        flags,
        if(lat IN (99.99, 999.9, 9999.9), NULL, lat) AS lat,
        if(lon IN (99.99, 999.9, 9999.9), NULL, lon) AS lon,
        if(elevation_m IN (99.99, 999.9, 9999.9), NULL, elevation_m) AS elevation_m,
        if(gust_kn IN (99.99, 999.9, 9999.9), NULL, gust_kn) AS gust_kn,
        if(max_f IN (99.99, 999.9, 9999.9), NULL, max_f) AS max_f,
        if(min_f IN (99.99, 999.9, 9999.9), NULL, min_f) AS min_f,
        if(rain_in IN (99.99, 999.9, 9999.9), NULL, rain_in) AS rain_in,
        if(snow_in IN (99.99, 999.9, 9999.9), NULL, snow_in) AS snow_in,
        if(visibility_mi IN (99.99, 999.9, 9999.9), NULL, visibility_mi) AS visibility_mi
    FROM weather_obs
)
WHERE elevation_m < 500 AND lat IS NOT NULL AND lon IS NOT NULL
