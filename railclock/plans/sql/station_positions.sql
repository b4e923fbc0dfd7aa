-- uses: stations
SELECT station_code, lat, lon
FROM stations
WHERE lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY lat, lon) = 1
