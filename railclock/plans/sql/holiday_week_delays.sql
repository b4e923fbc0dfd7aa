-- uses: trips
SELECT
    week_no::INT AS iso_week,
    (SELECT count(*) FROM holidays WHERE holiday_year = 2024 AND week(holiday_date) = week_no)
        AS n_holidays,
    week_no IN (1, 7, 8, 15, 16, 43, 44, 52) OR week_no BETWEEN 28 AND 35 AS is_school_holiday,
    count(arr_delay) AS n_trips,
    avg(arr_delay) AS mean_delay,
    median(arr_delay) AS median_delay,
    avg((arr_delay >= 5)::INT) AS late_rate_5,
    avg((arr_delay >= 10)::INT) AS late_rate_10,
    avg((arr_delay >= 15)::INT) AS late_rate_15,
    avg((arr_delay >= 30)::INT) AS late_rate_30,
    avg((arr_delay >= 60)::INT) AS late_rate_60
FROM range(1, 53) AS weeks(week_no)
LEFT JOIN trips
    ON trips.iso_week = week_no AND file_year = 2024 AND starts_with(origin_name, 'Paris')
GROUP BY week_no
