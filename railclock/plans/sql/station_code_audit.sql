-- uses: trips_build, stations
WITH visits AS (
    SELECT
        dep_order,
        unnest([origin_code, dest_code]) AS station_code,
        unnest([origin_name, dest_name]) AS name
    FROM trips_build
),
used AS (
    SELECT station_code, count(DISTINCT dep_order) AS n_trips, min(name) AS trip_name
    FROM visits
    GROUP BY ALL
),
listed AS (
    SELECT station_code, count(*) AS n_stations, max(region_name) AS region_name
    FROM stations
    WHERE station_code IS NOT NULL
    GROUP BY ALL
)
SELECT
    station_code,
    CASE
        WHEN listed.n_stations IS NULL THEN 'unknown'
        WHEN listed.n_stations > 1 THEN 'repeated'
        WHEN region_name IS NULL THEN 'no_region'
    END AS problem,
    coalesce(listed.n_stations, 0) AS n_stations,
    coalesce(used.n_trips, 0) AS n_trips,
    trip_name
FROM listed
FULL JOIN used USING (station_code)
WHERE problem IS NOT NULL
