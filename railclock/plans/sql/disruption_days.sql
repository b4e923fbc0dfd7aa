-- uses: trips
WITH days AS (
    SELECT service_date, count(*) AS n_trips, count(*) FILTER (late_15) AS n_late_15
    FROM trips
    GROUP BY ALL
)
SELECT
    *,
    n_late_15 / n_trips AS late_rate_15,
    coalesce(sum(n_trips) OVER recent, 0)::BIGINT AS baseline_trips,
    sum(n_late_15) OVER recent / sum(n_trips) OVER recent AS baseline_rate,
    coalesce(n_late_15 >= 3 AND late_rate_15 >= 2 * baseline_rate, false) AS is_peak
FROM days
WINDOW recent AS (
    ORDER BY service_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
