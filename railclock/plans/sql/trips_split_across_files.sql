-- uses: endpoints, trips_build
WITH firsts AS (
    SELECT
        *,
        struct_pack(
            service, trip_id, service_date, train_number,
            origin_code, origin_name, dest_code, dest_name, operator_name
        ) AS run,
        (epoch_us(observed_at) - epoch_us(scheduled_at)) / 60e6 AS delay
    FROM endpoints
    QUALIFY row_number() OVER (PARTITION BY run, role ORDER BY source_order) = 1
),
paired AS (
    SELECT
        unnest(run),
        d.source_order AS dep_order,
        d.file_year AS dep_file_year,
        a.file_year AS arr_file_year,
        d.delay AS dep_delay,
        a.delay AS arr_delay
    FROM firsts AS d
    JOIN firsts AS a USING (run)
    WHERE d.role = 'departure' AND a.role = 'arrival'
)
SELECT * FROM paired
ANTI JOIN trips_build USING (
    service, trip_id, service_date, train_number,
    origin_code, origin_name, dest_code, dest_name, operator_name
)
