-- uses: trips
SELECT
    dest_name,
    file_year,
    count(*) AS n_trips,
    avg((arr_delay >= 5)::INT) AS late_rate_5,
    avg((arr_delay >= 15)::INT) AS late_rate_15
FROM trips
WHERE dest_name IN (
    SELECT dest_name FROM trips GROUP BY dest_name ORDER BY count(*) DESC, dest_name LIMIT 50
)
GROUP BY ALL
