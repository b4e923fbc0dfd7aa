-- uses: trips
WITH judged AS (
    SELECT
        service,
        date_trunc('month', service_date)::DATE AS month_start,
        late_5,
        CASE duration_class
            WHEN '<1h30' THEN late_5 WHEN '1h30-3h' THEN late_10 ELSE late_15
        END AS officially_late
    FROM trips
    WHERE duration_class IS NOT NULL
)
SELECT
    service,
    month_start,
    count(*) AS n_trips,
    avg(late_5::INT) AS flat_rate,
    avg(officially_late::INT) AS official_rate,
    count(*) FILTER (late_5 AND NOT officially_late) AS n_hidden,
    (
        SELECT sum(late_arrivals) / nullif(sum(planned - cancelled), 0)
        FROM regularity AS r
        WHERE service = 'slo'
            AND r.month_start = judged.month_start
            AND planned + cancelled + late_arrivals IS NOT NULL
    ) AS published_rate
FROM judged
GROUP BY service, month_start
