-- uses: trips
WITH repeated_keys AS (
    SELECT
        service, file_year, trip_id, service_date, train_number,
        origin_code, origin_name, dest_code, dest_name, operator_name
    FROM trips
    GROUP BY ALL
    HAVING count(*) > 1
),
repeated_ids AS (
    SELECT service, file_year, trip_id FROM trips GROUP BY ALL HAVING count(*) > 1
)
SELECT
    (SELECT count(*) FROM repeated_keys) AS n_repeated_keys,
    count(*) FILTER (dep_delay IS NULL OR arr_delay IS NULL) AS n_missing_times,
    (SELECT count(*) FROM repeated_ids) AS n_repeated_ids,
    count(*) FILTER (arr_observed < dep_observed) AS n_reversed
FROM trips
