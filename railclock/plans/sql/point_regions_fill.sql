-- uses: timing_points, station_regions
WITH RECURSIVE links AS (
    SELECT prev_point_code AS source, point_code AS target
    FROM timing_points
    WHERE prev_point_code IS NOT NULL
    UNION
    SELECT point_code, prev_point_code FROM timing_points WHERE prev_point_code IS NOT NULL
),
reached(point_code, region_name, hops) USING KEY (point_code) AS (
    SELECT station_code, region_name, 0 FROM station_regions WHERE station_code IS NOT NULL
    UNION ALL
    SELECT target, min(region_name), min(hops) + 1
    FROM reached
    JOIN links ON source = point_code
    WHERE target NOT IN (SELECT point_code FROM recurring.reached)
    GROUP BY target
)
SELECT *
FROM (SELECT DISTINCT point_code FROM timing_points)
LEFT JOIN reached USING (point_code)
