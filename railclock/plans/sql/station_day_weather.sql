-- uses: station_positions, lowland_observations
WITH readings AS (
    SELECT
        obs_date,
        lat AS site_lat,
        lon AS site_lon,
        max(gust_kn) * 1.852 AS gust_kmh,
        (max(max_f) - 32) * 5 / 9 AS max_c,
        (min(min_f) - 32) * 5 / 9 AS min_c,
        avg(rain_in) * 25.4 AS rain_mm,
        avg(snow_in) * 2.54 AS snow_cm
    FROM lowland_observations
    GROUP BY ALL
),
neighbours AS (
    SELECT
        station_code,
        site_lat,
        site_lon,
        (lat - site_lat) * (lat - site_lat) + (lon - site_lon) * (lon - site_lon) AS squared
    FROM station_positions
    JOIN (SELECT DISTINCT site_lat, site_lon FROM readings)
        ON site_lat BETWEEN lat - 1 AND lat + 1
)
SELECT station_code, readings.*
FROM neighbours
JOIN readings USING (site_lat, site_lon)
WHERE squared <= 0.25
QUALIFY row_number() OVER (
    PARTITION BY station_code, obs_date ORDER BY squared, site_lat, site_lon
) = 1
