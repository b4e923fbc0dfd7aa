WITH dated AS (
    SELECT date_trunc('month', month_start)::DATE AS first_day, origin_name, dest_name
    FROM regularity
    WHERE month_start IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM dated
)
SELECT
    month_start,
    count(first_day) AS n_rows,
    count(DISTINCT (origin_name, dest_name))
        FILTER (origin_name IS NOT NULL AND dest_name IS NOT NULL) AS n_routes
FROM months
LEFT JOIN dated ON first_day = month_start
GROUP BY ALL
