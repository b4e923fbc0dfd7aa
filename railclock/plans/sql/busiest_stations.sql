-- uses: trips
WITH visits AS (
    SELECT 'origin' AS list_name, origin_name AS station_name FROM trips
    UNION ALL
    SELECT 'destination', dest_name FROM trips
    UNION ALL
    SELECT 'destination_from_paris', dest_name FROM trips WHERE starts_with(origin_name, 'Paris')
)
SELECT
    list_name,
    station_name,
    row_number() OVER (
        PARTITION BY list_name ORDER BY count(*) DESC, station_name
    )::INT AS sort_order,
    count(*) AS n_trips
FROM visits
GROUP BY list_name, station_name
QUALIFY sort_order <= 10
