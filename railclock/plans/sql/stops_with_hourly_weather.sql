-- uses: marked_events, station_positions
WITH stops AS (
    SELECT
        min(source_order) AS stop_order,
        trip_id,
        point_rank,
        first(point_code ORDER BY source_order) AS point_code,
        date_trunc('hour', coalesce(min(observed_at), min(estimated_at), min(scheduled_at)))
            AS stop_hour
    FROM marked_events
    WHERE event_type IN ('A', 'D')
    GROUP BY trip_key, trip_id, point_rank
),
measured AS (
    SELECT read_at, nullif(nullif(nullif(
        COLUMNS('^(lat|lon|elevation_m|temp_f|rain_in|gust_kn)$'), 99.99), 999.9), 9999.9) AS "\1"
    FROM weather_hourly
),
spots AS (
    SELECT
        date_trunc('hour', read_at) AS read_hour,
        lat AS site_lat,
        lon AS site_lon,
        (avg(temp_f) - 32) * 5 / 9 AS temperature_c,
        avg(rain_in) * 25.4 AS rain_mm,
        max(gust_kn) * 1.852 AS gust_kmh
    FROM measured
    WHERE elevation_m < 500 AND lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY ALL
),
candidates AS (
    SELECT *, (lat - site_lat) * (lat - site_lat) + (lon - site_lon) * (lon - site_lon) AS squared
    FROM stops
    LEFT JOIN station_positions ON station_code = point_code
    LEFT JOIN spots ON read_hour = if(lat IS NULL, NULL, stop_hour)
)
SELECT
    stop_order, trip_id, point_rank, point_code, stop_hour,
    site_lat, site_lon, sqrt(squared) AS site_distance, temperature_c, rain_mm, gust_kmh
FROM candidates
QUALIFY row_number() OVER (PARTITION BY stop_order ORDER BY squared, site_lat, site_lon) = 1
