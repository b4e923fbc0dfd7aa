-- uses: weather_trips
SELECT
    dep_order, file_year, service_date, dest_region, arr_delay, has_weather,
    gust_kmh, max_c, min_c, rain_mm, snow_cm, visibility_km, frost, rain, snow, thunder
FROM weather_trips
