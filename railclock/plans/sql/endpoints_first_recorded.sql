-- uses: endpoints
SELECT
    source_order, trip_id, service_date, engine, role, observed_at,
    count(*) OVER copies AS n_copies
FROM endpoints
WINDOW copies AS (PARTITION BY trip_key, engine, role)
QUALIFY row_number() OVER (copies ORDER BY source_order) = 1
