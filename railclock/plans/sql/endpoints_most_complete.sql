-- uses: marked_events
SELECT
    source_order, trip_id, service_date, engine, role,
    scheduled_at, observed_at, estimated_at, n_times,
    count(*) OVER copies AS n_copies
FROM marked_events
WHERE is_described AND role IS NOT NULL
WINDOW copies AS (PARTITION BY trip_key, engine, role)
QUALIFY row_number() OVER (copies ORDER BY n_times DESC, source_order) = 1
