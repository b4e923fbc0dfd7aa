-- uses: marked_events, endpoints
WITH firsts AS (
    SELECT *, coalesce(observed_at, estimated_at) AS actual_at
    FROM marked_events
    WHERE is_described AND role IS NOT NULL
        AND scheduled_at IS NOT NULL AND estimated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_key, role ORDER BY source_order) = 1
),
observed_trips AS (SELECT trip_key FROM endpoints GROUP BY ALL HAVING count(DISTINCT role) = 2)
SELECT
    d.source_order AS dep_order,
    d.service,
    d.file_year,
    d.trip_id,
    d.service_date,
    d.actual_at AS dep_observed,
    a.actual_at AS arr_observed,
    (epoch_us(d.actual_at) - epoch_us(d.scheduled_at)) / 60e6 AS dep_delay,
    (epoch_us(a.actual_at) - epoch_us(a.scheduled_at)) / 60e6 AS arr_delay,
    d.observed_at IS NULL AS dep_estimated,
    a.observed_at IS NULL AS arr_estimated,
    observed_trips.trip_key IS NULL AS is_rescued
FROM firsts AS d
JOIN firsts AS a USING (trip_key)
LEFT JOIN observed_trips USING (trip_key)
WHERE d.role = 'departure' AND a.role = 'arrival'
