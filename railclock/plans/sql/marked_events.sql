SELECT
    *,
    struct_pack(
        service, file_year, trip_id, service_date, train_number,
        origin_code, origin_name, dest_code, dest_name, operator_name
    ) AS trip_key,
    point_code = origin_code AND event_type IN ('D', 'P', 'I') AS is_departure,
    point_code = dest_code AND event_type IN ('A', 'P', 'I') AS is_arrival,
    CASE
        WHEN is_departure AND NOT is_arrival THEN 'departure'
        WHEN is_arrival AND NOT is_departure THEN 'arrival'
    END AS role,
    list_count([scheduled_at, observed_at, estimated_at])::INT AS n_times,
    list_count([
        trip_id, service_date::VARCHAR, train_number, origin_code, origin_name, dest_code,
        dest_name, operator_code, operator_name, activity_code, activity, point_code,
        distance_m::VARCHAR, event_type, engine, traction
    ]) = 16 AS is_described,
    is_described AND n_times = 3 AS is_complete
FROM stop_events
