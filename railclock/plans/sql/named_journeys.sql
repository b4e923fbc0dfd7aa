-- uses: timing_points
WITH usual_names AS (
    SELECT point_code, point_name
    FROM stop_events
    WHERE point_name IS NOT NULL
    GROUP BY point_code, point_name
    QUALIFY row_number() OVER (PARTITION BY point_code ORDER BY count(*) DESC, point_name) = 1
),
calls AS (
    SELECT * FROM timing_points LEFT JOIN usual_names USING (point_code) WHERE is_call
)
SELECT
    boarding.point_code AS from_code,
    alighting.point_code AS to_code,
    boarding.dep_hour::INT AS dep_hour,
    boarding.point_name AS from_name,
    alighting.point_name AS to_name,
    alighting.in_delay AS delay
FROM calls AS boarding
JOIN calls AS alighting USING (trip_key)
WHERE boarding.point_rank < alighting.point_rank AND boarding.point_code != alighting.point_code
    AND boarding.out_delay IS NOT NULL AND alighting.in_delay IS NOT NULL
