-- uses: trips
SELECT
    train_number, origin_name, dest_name, operator_name,
    count(*) OVER train AS n_trips,
    min(service_date) OVER train AS first_date,
    max(service_date) OVER train AS last_date
FROM trips
WINDOW train AS (PARTITION BY train_number)
QUALIFY row_number() OVER (train ORDER BY file_year, trip_id, service_date, dep_order) = 1
