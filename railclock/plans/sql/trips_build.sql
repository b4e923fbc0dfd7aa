-- uses: endpoints
WITH firsts AS (
    SELECT * FROM endpoints
    QUALIFY row_number() OVER (PARTITION BY trip_key, role ORDER BY source_order) = 1
)
SELECT
    d.source_order AS dep_order,
    unnest(trip_key),
    d.activity AS dep_activity,
    a.activity AS arr_activity,
    d.engine AS dep_engine,
    a.engine AS arr_engine,
    d.scheduled_at AS dep_scheduled,
    d.observed_at AS dep_observed,
    a.scheduled_at AS arr_scheduled,
    a.observed_at AS arr_observed,
    trunc(a.distance_m)::BIGINT AS distance_m
FROM firsts AS d
JOIN firsts AS a USING (trip_key)
WHERE d.role = 'departure' AND a.role = 'arrival'
