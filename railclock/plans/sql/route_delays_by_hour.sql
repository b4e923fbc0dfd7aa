-- uses: trips
SELECT
    dest_city,
    dep_hour,
    count(*) AS n_trips,
    avg(arr_delay) AS mean_delay,
    median(arr_delay) AS median_delay,
    avg((arr_delay >= 5)::INT) AS late_rate_5,
    avg((arr_delay >= 10)::INT) AS late_rate_10,
    avg((arr_delay >= 15)::INT) AS late_rate_15,
    avg((arr_delay >= 30)::INT) AS late_rate_30,
    avg((arr_delay >= 60)::INT) AS late_rate_60,
    count(*) > 100 AS enough_trips
FROM (SELECT *, unnest(['Lyon', 'Nantes', 'Marseille', 'Lille']) AS dest_city FROM trips)
WHERE starts_with(origin_name, 'Paris') AND starts_with(dest_name, dest_city)
GROUP BY ALL
