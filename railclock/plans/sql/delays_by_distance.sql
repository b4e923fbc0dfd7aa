-- uses: trips
WITH extremes AS (
    SELECT
        min(distance_m) AS lo,
        max(distance_m) AS hi,
        if(lo < hi, 0, if(lo = 0, 1e-3, 1e-3 * abs(lo))) AS margin
    FROM trips
    HAVING count(*) > 0
),
bins AS (
    SELECT
        *,
        (lo - margin) + step * ((hi + margin) - (lo - margin)) / 10
            - if(step = 0, 1e-3 * (hi - lo), 0) AS bin_lower,
        (lo - margin) + (step + 1) * ((hi + margin) - (lo - margin)) / 10 AS bin_upper
    FROM (SELECT *, unnest(range(10)) AS step FROM extremes)
)
SELECT
    step::INT AS bin_index,
    bin_lower,
    bin_upper,
    trunc(bin_lower / 1000)::BIGINT || ' - ' || trunc(bin_upper / 1000)::BIGINT AS bin_label,
    count(arr_delay) AS n_trips,
    avg(arr_delay) AS mean_delay,
    median(arr_delay) AS median_delay,
    avg((arr_delay >= 5)::INT) AS late_rate_5,
    avg((arr_delay >= 10)::INT) AS late_rate_10,
    avg((arr_delay >= 15)::INT) AS late_rate_15,
    avg((arr_delay >= 30)::INT) AS late_rate_30,
    avg((arr_delay >= 60)::INT) AS late_rate_60,
    count(arr_delay) > 5000 AS enough_trips
FROM bins
LEFT JOIN trips ON if(
    lo = hi,
    step = 4,
    (step = 0 OR 10 * (distance_m - lo) > step * (hi - lo))
        AND 10 * (distance_m - lo) <= (step + 1) * (hi - lo)
)
GROUP BY ALL
