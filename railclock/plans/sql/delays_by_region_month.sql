-- uses: located_trips
SELECT dest_region, month, count(*) AS n_trips, avg(late_5::INT) AS late_rate_5
FROM located_trips
WHERE dest_region IS NOT NULL
GROUP BY ALL
