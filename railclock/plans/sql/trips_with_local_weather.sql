-- uses: trips, station_day_weather
SELECT dep_order, dest_code, service_date, arr_delay, site_lat, site_lon, gust_kmh, max_c, rain_mm
FROM trips
LEFT JOIN station_day_weather ON station_code = dest_code AND obs_date = service_date
