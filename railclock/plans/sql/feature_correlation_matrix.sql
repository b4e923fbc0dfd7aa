-- uses: numeric_trip_cells
SELECT
    a.name AS column_a,
    b.name AS column_b,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS r
FROM numeric_trip_cells AS a
JOIN numeric_trip_cells AS b ON a.row_id = b.row_id AND a.name <= b.name
GROUP BY ALL
