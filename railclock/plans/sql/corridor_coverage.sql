-- uses: located_trips
SELECT
    arr_activity,
    to_label AS corridor,
    count(*) AS n_trips,
    row_number() OVER (ORDER BY n_trips DESC, arr_activity)::INT AS sort_order
FROM located_trips
LEFT JOIN label_maps ON map_name = 'corridor' AND from_label = arr_activity
WHERE starts_with(origin_name, 'Paris') AND starts_with(arr_activity, 'TAGV')
GROUP BY arr_activity, to_label
