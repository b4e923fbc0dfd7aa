-- uses: trips
WITH samples AS (
    SELECT duration_class AS curve, arr_delay AS delay FROM trips WHERE arr_delay BETWEEN -10 AND 50
    UNION ALL
    SELECT 'arrival', arr_delay FROM trips WHERE arr_delay BETWEEN -5 AND 20
    UNION ALL
    SELECT 'departure', dep_delay FROM trips WHERE dep_delay BETWEEN -5 AND 20
),
curves AS (
    SELECT
        curve,
        count(*) AS n_values,
        stddev_samp(delay) * pow(count(*), -0.2) AS bandwidth,
        min(delay) - 3 * bandwidth AS lo,
        max(delay) + 3 * bandwidth AS hi
    FROM samples
    GROUP BY curve
    HAVING count(DISTINCT delay) > 1
),
grid AS (
    SELECT *, lo + grid_index * (hi - lo) / 199 AS delay_minutes
    FROM (SELECT *, unnest(range(200))::INT AS grid_index FROM curves)
)
SELECT
    curve,
    grid_index,
    delay_minutes,
    avg(exp(-pow((delay_minutes - delay) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi())))
        AS density,
    bandwidth,
    n_values
FROM grid
JOIN samples USING (curve)
GROUP BY ALL
