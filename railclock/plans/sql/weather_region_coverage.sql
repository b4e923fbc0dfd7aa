-- uses: regional_weather, weather_trips
WITH regions AS (SELECT region_name FROM departments UNION SELECT region_name FROM regional_weather)
SELECT
    r.region_name,
    r.region_name IN (SELECT region_name FROM departments) AS in_departments,
    count(obs_date) AS n_days,
    min(obs_date) AS first_date,
    max(obs_date) AS last_date,
    (SELECT count(*) FROM weather_trips WHERE dest_region = r.region_name) AS n_trips,
    (SELECT count(*) FROM weather_trips WHERE dest_region = r.region_name AND has_weather)
        AS n_with_weather
FROM regions AS r
LEFT JOIN regional_weather AS w ON w.region_name = r.region_name
GROUP BY r.region_name
