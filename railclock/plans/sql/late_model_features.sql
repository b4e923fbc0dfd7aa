-- uses: trips, station_regions, regional_weather
SELECT
    dep_order,
    if(file_year <= 2023, 'train', 'test') AS split,
    weekday,
    month,
    hour(dep_scheduled)::INT AS scheduled_hour,
    service_date IN (SELECT holiday_date FROM holidays) AS is_holiday,
    distance_m, scheduled_duration, dep_activity, origin_code, dest_code,
    s.region_name AS dest_region,
    gust_kmh, rain_mm, max_c, late_15
FROM trips
LEFT JOIN station_regions AS s ON station_code = dest_code
LEFT JOIN regional_weather AS w ON w.region_name = s.region_name AND obs_date = service_date
