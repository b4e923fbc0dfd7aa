-- uses: weather_trips
WITH measures AS (
    SELECT
        dep_delay, arr_delay, late_5, late_10, late_15, late_30, late_60, snow_cm,
        len([e FOR e IN [0, 30, 40, 50, 60, 70, 80] IF e <= coalesce(gust_kmh, 0)]) - 1
            AS gust_bin,
        len([e FOR e IN [0, 5, 10, 15] IF e <= coalesce(rain_mm, 0)]) - 1
            AS rain_bin,
        len([e FOR e IN [0, 5, 10, 15, 20, 25, 30, 35] IF e <= coalesce(max_c, 0)]) - 1
            AS max_bin,
        len([e FOR e IN [-15, -5, 0, 5, 10, 15] IF e <= coalesce(min_c, 0)]) - 1
            AS min_bin
    FROM weather_trips
    -- A row of nulls counts for nothing, but lists every column even without trips.
    UNION ALL BY NAME SELECT NULL AS arr_delay
),
cells AS MATERIALIZED (
    SELECT *
    FROM (SELECT row_number() OVER () AS row_id, COLUMNS(*)::DOUBLE FROM measures)
    UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT
    a.name AS column_a,
    b.name AS column_b,
    regr_count(a.x, b.x)::BIGINT AS n_pairs,
    CASE
        WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1
            AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1
        THEN corr(a.x, b.x)
    END AS r
FROM cells AS a
JOIN cells AS b ON a.row_id = b.row_id AND a.name <= b.name
GROUP BY ALL
