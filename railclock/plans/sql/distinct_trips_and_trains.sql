SELECT 'trip_id' AS column_name, count(DISTINCT trip_id) AS n_distinct FROM stop_events
UNION ALL
SELECT 'train_number', count(DISTINCT train_number) FROM stop_events
