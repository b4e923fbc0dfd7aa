-- uses: trips
SELECT
    dep_order,
    service, file_year, trip_id, service_date, train_number,
    origin_code, origin_name, dest_code, dest_name, operator_name,
    dep_observed, arr_observed, distance_m, dep_delay, arr_delay
FROM trips
