-- uses: located_trips
SELECT
    dest_department_code,
    max(dest_department_name) AS department_name,
    count(*) AS n_trips,
    avg(arr_delay) AS mean_delay,
    median(arr_delay) AS median_delay,
    row_number() OVER (ORDER BY dest_department_code)::INT AS sort_order
FROM located_trips
WHERE dest_department_code IS NOT NULL
GROUP BY dest_department_code
