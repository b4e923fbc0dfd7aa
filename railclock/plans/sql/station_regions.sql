-- uses: stations
SELECT station_code, min(region_name) AS region_name
FROM stations
WHERE region_name IS NOT NULL
GROUP BY ALL
