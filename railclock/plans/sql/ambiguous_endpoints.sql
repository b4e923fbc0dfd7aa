-- uses: marked_events
SELECT
    source_order, service, file_year, trip_id, service_date,
    point_code, origin_name, event_type, observed_at
FROM marked_events
WHERE is_complete AND is_departure AND is_arrival
