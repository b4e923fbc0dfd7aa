-- uses: trips
SELECT
    dep_hour,
    count(*) AS n_trips,
    avg(arr_delay) AS mean_delay,
    median(arr_delay) AS median_delay,
    avg((arr_delay >= 5)::INT) AS late_rate_5,
    avg((arr_delay >= 10)::INT) AS late_rate_10,
    avg((arr_delay >= 15)::INT) AS late_rate_15,
    avg((arr_delay >= 30)::INT) AS late_rate_30,
    avg((arr_delay >= 60)::INT) AS late_rate_60,
    n_trips > 2000 AS enough_trips,
    sum(if(enough_trips, n_trips, 0)) OVER ()::BIGINT AS covered_trips
FROM trips
GROUP BY dep_hour
