-- uses: trips
SELECT
    service,
    service_date,
    count(*) AS n_trips,
    avg(arr_delay) AS mean_delay,
    max(arr_delay) AS max_delay,
    count(*) FILTER (arr_delay >= 5) AS n_late_5,
    count(*) FILTER (arr_delay >= 10) AS n_late_10,
    count(*) FILTER (arr_delay >= 15) AS n_late_15,
    count(*) FILTER (arr_delay >= 30) AS n_late_30,
    count(*) FILTER (arr_delay >= 60) AS n_late_60
FROM trips
GROUP BY ALL
