-- uses: trips
WITH dates AS (SELECT holiday_date FROM holidays),
classed AS (
    SELECT
        *,
        CASE
            WHEN service_date IN (FROM dates) THEN 'holiday'
            WHEN weekday = 0 AND service_date + 1 IN (FROM dates) THEN 'bridge'
            WHEN weekday = 4 AND service_date - 1 IN (FROM dates) THEN 'bridge'
            WHEN weekday >= 5 THEN 'weekend'
            ELSE 'workday'
        END AS day_kind
    FROM trips
)
SELECT
    service,
    day_kind,
    count(*) AS n_trips,
    avg(arr_delay) AS mean_delay,
    median(arr_delay) AS median_delay,
    avg((arr_delay >= 5)::INT) AS late_rate_5,
    avg((arr_delay >= 10)::INT) AS late_rate_10,
    avg((arr_delay >= 15)::INT) AS late_rate_15,
    avg((arr_delay >= 30)::INT) AS late_rate_30,
    avg((arr_delay >= 60)::INT) AS late_rate_60
FROM classed
GROUP BY ALL
