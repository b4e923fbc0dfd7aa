-- uses: endpoints
SELECT
    source_order, trip_id, service_date, engine, role, observed_at,
    count(*) OVER copies AS n_copies,
    min(source_order) OVER copies AS first_order
FROM endpoints
WINDOW copies AS (PARTITION BY trip_key, engine, role)
QUALIFY n_copies > 1
