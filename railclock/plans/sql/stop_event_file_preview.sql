SELECT
    service,
    file_year,
    row_number() OVER (PARTITION BY service, file_year ORDER BY source_order)::INT AS row_no,
    source_order, trip_id, service_date, point_name, event_type, scheduled_at, observed_at
FROM stop_events
QUALIFY row_no <= 5
