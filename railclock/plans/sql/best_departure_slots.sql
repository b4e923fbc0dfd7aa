-- uses: trips
WITH routes AS (
    SELECT origin_name, dest_name, count(*) AS n_trips, avg(late_5::INT) AS route_rate
    FROM trips
    GROUP BY ALL
),
slots AS (
    SELECT origin_name, dest_name, hour(dep_scheduled)::INT AS slot, avg(late_5::INT) AS rate
    FROM trips
    GROUP BY ALL
    HAVING count(*) > 10
)
SELECT
    routes.*,
    count(*) AS n_slots,
    first(slot ORDER BY rate, slot) AS best_hour,
    min(rate) AS best_rate,
    first(slot ORDER BY rate DESC, slot) AS worst_hour,
    max(rate) AS worst_rate
FROM routes
JOIN slots USING (origin_name, dest_name)
GROUP BY ALL
