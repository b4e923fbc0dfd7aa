-- uses: located_trips
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id FROM located_trips
    -- Without trips, one row of nulls still lists every column.
    FULL JOIN (SELECT 1 AS filler) ON true
),
texts AS (
    SELECT row_id, name, text
    FROM numbered
    UNPIVOT INCLUDE NULLS (text FOR name IN (
        service, trip_id, train_number, origin_code, origin_name, dest_code, dest_name,
        operator_name, dep_activity, arr_activity, dep_engine, arr_engine,
        origin_segment, origin_department_code, origin_department_name, origin_region,
        dest_segment, dest_department_code, dest_department_name, dest_region
    ))
),
others AS (
    SELECT
        row_id, file_year, distance_m, dep_delay, arr_delay, scheduled_duration, observed_duration,
        late_5, late_10, late_15, late_30, late_60, month, iso_week, weekday, dep_hour, arr_hour,
        epoch(COLUMNS('^(service_date|(dep|arr)_(scheduled|observed))$')),
        coalesce(list_position(['<1h30', '1h30-3h', '>3h'], duration_class), 0) - 1
            AS duration_class,
        service_date IN (SELECT holiday_date FROM holidays) AS is_holiday
    FROM numbered
)
SELECT
    row_id,
    name,
    if(text IS NULL, 0, dense_rank() OVER (PARTITION BY name ORDER BY text NULLS LAST)) - 1e0 AS x
FROM texts
UNION ALL
SELECT *
FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::DOUBLE FROM others)
UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (row_id))))
