SELECT
    min(source_order) AS run_order,
    service, file_year, trip_id, service_date, train_number,
    origin_code, origin_name, dest_code, dest_name, operator_name,
    count(*) AS n_events,
    count(DISTINCT point_code) AS n_points,
    count(DISTINCT activity) AS n_activities,
    count(DISTINCT engine) AS n_engines,
    min(scheduled_at) AS first_scheduled,
    max(scheduled_at) AS last_scheduled
FROM stop_events
GROUP BY ALL
