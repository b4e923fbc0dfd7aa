-- uses: lowland_observations
WITH sites AS (SELECT lat, lon, count(*) AS n_obs FROM lowland_observations GROUP BY ALL),
nearest AS (
    SELECT *, (
        SELECT place_id
        FROM places AS p
        WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
        ORDER BY (s.lat - p.lat) * (s.lat - p.lat) + (s.lon - p.lon) * (s.lon - p.lon), place_id
        LIMIT 1
    ) AS place_id
    FROM sites AS s
)
SELECT nearest.lat, nearest.lon, place_id, area, to_label AS region_name, n_obs
FROM nearest
LEFT JOIN places USING (place_id)
LEFT JOIN label_maps ON map_name = 'area' AND from_label = area
