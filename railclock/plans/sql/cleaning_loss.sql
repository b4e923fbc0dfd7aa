-- uses: marked_events, endpoints, trips_build
WITH survivors AS (
    SELECT 'raw' AS stage, service, file_year, trip_id FROM stop_events
    UNION ALL
    SELECT 'complete', service, file_year, trip_id FROM marked_events WHERE is_complete
    UNION ALL
    SELECT 'endpoints', service, file_year, trip_id FROM endpoints
    UNION ALL
    SELECT DISTINCT ON (trip_key, engine, role) 'deduplicated', service, file_year, trip_id
    FROM endpoints
    UNION ALL
    SELECT 'trips', service, file_year, trip_id FROM trips_build
),
files AS (
    SELECT service, file_year, count(*) AS raw_rows, count(DISTINCT trip_id) AS raw_ids
    FROM stop_events
    GROUP BY ALL
),
stages AS (
    SELECT *, unnest(['raw', 'complete', 'endpoints', 'deduplicated', 'trips']) AS stage FROM files
)
SELECT
    service,
    file_year,
    stage,
    count(survivors.stage) AS n_rows,
    count(DISTINCT trip_id) AS n_trip_ids,
    (raw_rows - n_rows) / raw_rows AS row_loss,
    (raw_ids - n_trip_ids) / nullif(raw_ids, 0) AS trip_loss
FROM stages
LEFT JOIN survivors USING (service, file_year, stage)
GROUP BY service, file_year, stage, raw_rows, raw_ids
