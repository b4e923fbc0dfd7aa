-- uses: located_trips
SELECT
    file_year, operator_name, origin_name, dest_name, dest_region, month, weekday, dep_hour,
    count(*) AS n_trips,
    sum(trunc((epoch_us(arr_observed) - epoch_us(arr_scheduled)) / 1e6))::BIGINT AS delay_seconds,
    count(*) FILTER (arr_delay >= 5) AS n_late_5,
    count(*) FILTER (arr_delay >= 10) AS n_late_10,
    count(*) FILTER (arr_delay >= 15) AS n_late_15,
    count(*) FILTER (arr_delay >= 30) AS n_late_30,
    count(*) FILTER (arr_delay >= 60) AS n_late_60
FROM located_trips
GROUP BY ALL
