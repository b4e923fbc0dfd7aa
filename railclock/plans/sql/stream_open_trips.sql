-- uses: endpoints
SELECT
    min(source_order) AS source_order,
    service, file_year, trip_id, service_date, train_number,
    if(min(role) = 'arrival', 'departure', 'arrival') AS missing_role,
    arg_min(observed_at, endpoints.source_order) AS observed_at,
    count(*) AS n_rows
FROM endpoints
GROUP BY trip_key, service, file_year, trip_id, service_date, train_number
HAVING count(DISTINCT role) = 1
