SELECT
    service,
    file_year,
    count(distance_m) AS n_values,
    avg(distance_m) AS mean_m,
    stddev_samp(distance_m) AS stddev_m,
    min(distance_m) AS min_m,
    quantile_cont(distance_m, 0.25) AS q1_m,
    quantile_cont(distance_m, 0.5) AS median_m,
    quantile_cont(distance_m, 0.75) AS q3_m,
    max(distance_m) AS max_m
FROM stop_events
GROUP BY ALL
