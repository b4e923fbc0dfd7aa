-- uses: located_trips
WITH fast_trips AS (
    SELECT
        arr_delay,
        if(named.to_label = 'Inconnu', coalesce(regional.to_label, 'Inconnu'), named.to_label)
            AS corridor
    FROM located_trips
    JOIN label_maps AS named ON named.map_name = 'corridor' AND named.from_label = arr_activity
    LEFT JOIN label_maps AS regional
        ON regional.map_name = 'corridor_override' AND regional.from_label = dest_region
    WHERE starts_with(origin_name, 'Paris') AND starts_with(arr_activity, 'TAGV')
)
SELECT
    corridor,
    count(*) AS n_trips,
    avg(arr_delay) AS mean_delay,
    median(arr_delay) AS median_delay,
    avg((arr_delay >= 5)::INT) AS late_rate_5,
    avg((arr_delay >= 10)::INT) AS late_rate_10,
    avg((arr_delay >= 15)::INT) AS late_rate_15,
    avg((arr_delay >= 30)::INT) AS late_rate_30,
    avg((arr_delay >= 60)::INT) AS late_rate_60,
    row_number() OVER (ORDER BY late_rate_15 DESC, corridor)::INT AS sort_order
FROM fast_trips
WHERE corridor IS NOT NULL
GROUP BY corridor
