-- uses: trips
WITH busiest AS (
    SELECT
        dest_name,
        count(*) AS n_trips,
        avg(arr_delay) AS mean_delay,
        median(arr_delay) AS median_delay,
        avg((arr_delay >= 5)::INT) AS late_rate_5,
        avg((arr_delay >= 10)::INT) AS late_rate_10,
        avg((arr_delay >= 15)::INT) AS late_rate_15
    FROM trips
    GROUP BY ALL
    ORDER BY n_trips DESC, dest_name
    LIMIT 50
)
SELECT
    dest_name,
    row_number() OVER (ORDER BY late_rate_5 DESC, dest_name)::INT AS sort_order,
    * EXCLUDE (dest_name)
FROM busiest
QUALIFY sort_order <= 10
