WITH arrivals AS (
    SELECT *, (epoch_us(observed_at) - epoch_us(scheduled_at)) / 60e6 AS delay
    FROM (
        SELECT DISTINCT trip_id, point_code, scheduled_at, observed_at
        FROM stop_events
        WHERE event_type = 'A'
    )
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    point_code,
    date_trunc('hour', observed_at) AS window_start,
    count(*) AS n_arrivals,
    avg(delay) AS mean_delay,
    max(delay) AS max_delay,
    count(*) FILTER (delay >= 5) AS n_late_5
FROM arrivals
GROUP BY ALL
