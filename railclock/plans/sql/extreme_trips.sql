-- uses: trips
SELECT
    list_name, sort_order::INT AS sort_order,
    dep_order, trip_id, service_date, origin_name, dest_name, dep_delay, arr_delay
FROM (
    SELECT
        *,
        'latest_arrival' AS list_name,
        row_number() OVER (ORDER BY arr_delay DESC, dep_order) AS sort_order
    FROM trips
    UNION ALL
    SELECT *, 'earliest_departure', row_number() OVER (ORDER BY dep_delay, dep_order) FROM trips
)
WHERE sort_order <= 5
