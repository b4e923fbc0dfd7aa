-- uses: timing_points
WITH calls AS (
    SELECT point_code, (late_out - late_in) / 60e6 AS overrun FROM timing_points WHERE is_call
)
SELECT
    point_code,
    count(*) AS n_calls,
    avg(overrun) AS mean_overrun,
    sum(greatest(overrun, 0)) AS minutes_lost,
    count(*) FILTER (overrun >= 1) AS n_overran_1
FROM calls
WHERE overrun IS NOT NULL
GROUP BY ALL
