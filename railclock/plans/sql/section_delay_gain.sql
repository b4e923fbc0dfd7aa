-- uses: timing_points
SELECT
    prev_point_code,
    point_code,
    count(*) AS n_runs,
    avg(delay_gain) AS mean_gain,
    median(delay_gain) AS median_gain,
    max(delay_gain) AS max_gain,
    sum(greatest(delay_gain, 0)) AS minutes_lost,
    count(*) FILTER (delay_gain >= 5) AS n_lost_5
FROM timing_points
WHERE delay_gain IS NOT NULL
GROUP BY ALL
