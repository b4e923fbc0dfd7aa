-- uses: timing_points
WITH placed AS (
    SELECT
        *,
        point_rank = min(point_rank) OVER trip AS is_start,
        arg_max(coalesce(in_delay, out_delay), point_rank) OVER trip AS final_delay
    FROM timing_points
    WINDOW trip AS (PARTITION BY trip_key)
),
onsets AS (
    SELECT * FROM placed
    WHERE in_delay >= 5 OR out_delay >= 5
    QUALIFY row_number() OVER (PARTITION BY trip_key ORDER BY point_rank) = 1
)
SELECT
    point_code,
    count(*) AS n_trips,
    count(*) FILTER (is_start) AS n_from_start,
    count(*) FILTER (final_delay < 5) AS n_recovered,
    avg(final_delay) AS mean_final_delay
FROM onsets
GROUP BY ALL
