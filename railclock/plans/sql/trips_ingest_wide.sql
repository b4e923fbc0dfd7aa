-- uses: endpoints
WITH firsts AS (
    SELECT * FROM endpoints
    WHERE point_type IS NOT NULL AND point_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_key, role ORDER BY source_order) = 1
),
paired AS (
    SELECT
        d.source_order AS dep_order,
        unnest(trip_key),
        d.activity AS dep_activity,
        a.activity AS arr_activity,
        d.engine AS dep_engine,
        a.engine AS arr_engine,
        d.scheduled_at AS dep_scheduled,
        d.observed_at AS dep_observed,
        a.scheduled_at AS arr_scheduled,
        a.observed_at AS arr_observed,
        a.distance_m,
        d.point_type AS dep_point_type,
        a.point_type AS arr_point_type
    FROM firsts AS d
    JOIN firsts AS a USING (trip_key)
    WHERE d.role = 'departure' AND a.role = 'arrival'
)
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
FROM paired
