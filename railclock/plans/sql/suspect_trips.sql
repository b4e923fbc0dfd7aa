-- uses: trips
SELECT
    dep_order, service, file_year, trip_id, service_date, dep_observed, arr_observed,
    arr_observed < dep_observed AS is_reversed,
    count(*) OVER (PARTITION BY service, file_year, trip_id) AS n_same_id
FROM trips
QUALIFY is_reversed OR n_same_id > 1
