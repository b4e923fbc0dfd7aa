-- uses: trips, stop_event_files_parse
WITH firsts AS (
    SELECT
        *,
        struct_pack(
            service, file_year, trip_id, service_date, train_number,
            origin_code, origin_name, dest_code, dest_name, operator_name
        ) AS trip_key,
        point_code = origin_code AND event_type IN ('D', 'P', 'I') AS is_departure,
        point_code = dest_code AND event_type IN ('A', 'P', 'I') AS is_arrival
    FROM stop_event_files_parse
    WHERE COLUMNS(*) IS NOT NULL AND is_departure <> is_arrival
    QUALIFY row_number() OVER (PARTITION BY trip_key, is_departure ORDER BY line_order) = 1
),
delivered AS (
    SELECT
        unnest(trip_key),
        d.observed_at AS dep_observed,
        a.observed_at AS arr_observed,
        (epoch_us(a.observed_at) - epoch_us(a.scheduled_at)) / 60e6 AS arr_delay
    FROM firsts AS d
    JOIN firsts AS a USING (trip_key)
    WHERE d.is_departure AND a.is_arrival
)
SELECT
    service, file_year, trip_id, service_date, train_number,
    origin_code, origin_name, dest_code, dest_name, operator_name,
    coalesce(delivered.dep_observed, trips.dep_observed) AS dep_observed,
    coalesce(delivered.arr_observed, trips.arr_observed) AS arr_observed,
    coalesce(delivered.arr_delay, trips.arr_delay) AS arr_delay,
    CASE
        WHEN delivered.arr_delay IS NULL THEN 'kept'
        WHEN trips.arr_delay IS NULL THEN 'added'
        ELSE 'replaced'
    END AS outcome
FROM trips
FULL JOIN delivered USING (
    service, file_year, trip_id, service_date, train_number,
    origin_code, origin_name, dest_code, dest_name, operator_name
)
