-- uses: located_trips
SELECT
    dep_order, service, file_year, trip_id, service_date, origin_code, dest_code, arr_delay,
    origin_segment, origin_department_code, origin_department_name, origin_region,
    dest_segment, dest_department_code, dest_department_name, dest_region,
    service_date IN (SELECT holiday_date FROM holidays) AS is_holiday,
    len([edge FOR edge IN [-10, -5, 0, 5, 10, 15, 30, 60] IF edge <= arr_delay])::INT AS delay_class
FROM located_trips
