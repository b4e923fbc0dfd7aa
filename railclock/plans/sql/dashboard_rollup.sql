-- uses: located_trips
WITH copies AS (
    SELECT
        set_no::INT AS set_no,
        if(set_no IN (1, 2, 3, 4, 7), file_year, NULL) AS file_year,
        if(set_no = 3, operator_name, NULL) AS operator_name,
        if(set_no IN (6, 7), origin_name, NULL) AS origin_name,
        if(set_no IN (6, 7), dest_name, NULL) AS dest_name,
        if(set_no = 4, dest_region, NULL) AS dest_region,
        if(set_no = 2, month, NULL) AS month,
        if(set_no = 5, weekday, NULL) AS weekday,
        if(set_no = 5, dep_hour, NULL) AS dep_hour,
        arr_delay
    FROM (SELECT *, unnest(range(8)) AS set_no FROM located_trips)
)
SELECT
    * EXCLUDE (arr_delay),
    count(*) AS n_trips,
    avg(arr_delay) AS mean_delay,
    median(arr_delay) AS median_delay,
    avg((arr_delay >= 5)::INT) AS late_rate_5,
    avg((arr_delay >= 10)::INT) AS late_rate_10,
    avg((arr_delay >= 15)::INT) AS late_rate_15,
    avg((arr_delay >= 30)::INT) AS late_rate_30,
    avg((arr_delay >= 60)::INT) AS late_rate_60
FROM copies
GROUP BY ALL
