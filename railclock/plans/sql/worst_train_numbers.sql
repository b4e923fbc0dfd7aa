-- uses: trips
WITH trains AS (
    SELECT
        train_number,
        first(origin_name ORDER BY file_year, trip_id, service_date, dep_order) AS origin_name,
        first(dest_name ORDER BY file_year, trip_id, service_date, dep_order) AS dest_name,
        count(*) AS n_trips,
        avg(arr_delay) AS mean_delay,
        median(arr_delay) AS median_delay,
        avg((arr_delay >= 5)::INT) AS late_rate_5,
        avg((arr_delay >= 10)::INT) AS late_rate_10,
        avg((arr_delay >= 15)::INT) AS late_rate_15,
        avg((arr_delay >= 30)::INT) AS late_rate_30,
        avg((arr_delay >= 60)::INT) AS late_rate_60
    FROM trips
    GROUP BY ALL
)
SELECT
    train_number,
    row_number() OVER (ORDER BY late_rate_15 DESC, train_number)::INT AS sort_order,
    * EXCLUDE (train_number)
FROM trains
WHERE n_trips > 10
QUALIFY sort_order <= 10
