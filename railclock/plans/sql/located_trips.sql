-- uses: trips, stations
SELECT
    trips.*,
    o.segment AS origin_segment,
    o.department_code AS origin_department_code,
    o.department_name AS origin_department_name,
    o.region_name AS origin_region,
    d.segment AS dest_segment,
    d.department_code AS dest_department_code,
    d.department_name AS dest_department_name,
    d.region_name AS dest_region
FROM trips
LEFT JOIN stations AS o ON o.station_code = origin_code
LEFT JOIN stations AS d ON d.station_code = dest_code
