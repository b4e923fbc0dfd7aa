-- uses: located_trips, regional_weather
SELECT *, obs_date IS NOT NULL AS has_weather
FROM located_trips
LEFT JOIN regional_weather ON region_name = dest_region AND obs_date = service_date
WHERE file_year BETWEEN 2022 AND 2024
