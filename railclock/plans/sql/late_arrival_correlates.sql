-- uses: numeric_trip_cells
SELECT
    a.name AS feature,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS r,
    row_number() OVER (ORDER BY round(r, 9) DESC NULLS LAST, a.name)::INT AS sort_order,
    a.name IN ('dep_delay', 'observed_duration', 'dep_observed', 'arr_observed') AS known_late
FROM numeric_trip_cells AS a
JOIN numeric_trip_cells AS b ON a.row_id = b.row_id AND b.name = 'late_15'
WHERE a.name <> 'arr_delay' AND NOT starts_with(a.name, 'late_')
GROUP BY a.name
