-- uses: trips
WITH matched AS (
    SELECT
        file_year,
        arr_delay,
        coalesce(r.category, 'unknown') AS category,
        coalesce(r.activity_family, 'unknown') AS activity_family
    FROM trips
    LEFT JOIN activity_ref AS r
        ON ref_year = file_year
        AND activity = arr_activity
        AND r.operator_name = trips.operator_name
        AND r.category IS NOT NULL
        AND r.activity_family IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dep_order ORDER BY r.category, r.activity_family) = 1
)
SELECT
    file_year,
    category,
    activity_family,
    count(*) AS n_trips,
    avg(arr_delay) AS mean_delay,
    median(arr_delay) AS median_delay,
    avg((arr_delay >= 5)::INT) AS late_rate_5,
    avg((arr_delay >= 10)::INT) AS late_rate_10,
    avg((arr_delay >= 15)::INT) AS late_rate_15,
    avg((arr_delay >= 30)::INT) AS late_rate_30,
    avg((arr_delay >= 60)::INT) AS late_rate_60
FROM matched
GROUP BY ALL
