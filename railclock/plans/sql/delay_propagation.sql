-- uses: trips
SELECT
    floor(dep_delay / 5)::BIGINT * 5 AS dep_cell,
    floor(arr_delay / 5)::BIGINT * 5 AS arr_cell,
    count(*) AS n_trips,
    count(*) FILTER (arr_delay < dep_delay) AS n_recovered,
    count(*) FILTER (arr_delay = dep_delay) AS n_kept,
    count(*) FILTER (arr_delay > dep_delay) AS n_lost
FROM trips
WHERE dep_delay > -100 AND arr_delay < 600
GROUP BY ALL
