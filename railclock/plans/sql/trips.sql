-- uses: trips_build
SELECT
    *,
    (epoch_us(dep_observed) - epoch_us(dep_scheduled)) / 60e6 AS dep_delay,
    (epoch_us(arr_observed) - epoch_us(arr_scheduled)) / 60e6 AS arr_delay,
    arr_delay >= 5 AS late_5,
    arr_delay >= 10 AS late_10,
    arr_delay >= 15 AS late_15,
    arr_delay >= 30 AS late_30,
    arr_delay >= 60 AS late_60,
    (epoch_us(arr_scheduled) - epoch_us(dep_scheduled)) / 60e6 AS scheduled_duration,
    CASE
        WHEN scheduled_duration >= 180 THEN '>3h'
        WHEN scheduled_duration >= 90 THEN '1h30-3h'
        WHEN scheduled_duration >= 0 THEN '<1h30'
    END AS duration_class,
    (epoch_us(arr_observed) - epoch_us(dep_observed)) / 60e6 AS observed_duration,
    month(service_date)::INT AS month,
    week(service_date)::INT AS iso_week,
    (isodow(service_date) - 1)::INT AS weekday,
    hour(dep_observed)::INT AS dep_hour,
    hour(arr_observed)::INT AS arr_hour
FROM trips_build
