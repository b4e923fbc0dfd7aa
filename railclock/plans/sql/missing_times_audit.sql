-- uses: marked_events
SELECT
    service,
    file_year,
    count(*) AS n_rows,
    count(*) FILTER (n_times < 3) AS n_any_time,
    count(*) FILTER (scheduled_at IS NULL) AS n_no_scheduled,
    count(*) FILTER (observed_at IS NULL AND estimated_at IS NULL) AS n_no_actual,
    count(*) FILTER (observed_at IS NULL AND estimated_at IS NOT NULL) AS n_estimate_only,
    count(*) FILTER (NOT is_complete) AS n_incomplete,
    avg((n_times < 3)::INT) AS any_time_share
FROM marked_events
GROUP BY ALL
