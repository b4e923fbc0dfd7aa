-- uses: trips
WITH units AS (SELECT service, file_year, count(*) AS n_events FROM stop_events GROUP BY ALL)
SELECT
    service,
    file_year,
    n_events,
    count(dep_order) AS n_trips,
    count(*) FILTER (late_5) AS n_late_5,
    CASE
        WHEN service = 'slo' AND file_year = 2021 THEN 3
        WHEN file_year <= 2021 THEN 1
        ELSE 2
    END AS last_run
FROM units
LEFT JOIN trips USING (service, file_year)
GROUP BY ALL
