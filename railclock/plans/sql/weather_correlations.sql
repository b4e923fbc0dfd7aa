-- uses: weather_trips
WITH measures AS (
    SELECT
        dep_delay, arr_delay, late_5, late_10, late_15, late_30, late_60,
        gust_kmh, max_c, min_c, rain_mm, snow_cm, visibility_km, frost, rain, snow, thunder
    FROM weather_trips
    -- A row of nulls counts for nothing, but lists every column even without trips.
    UNION ALL BY NAME SELECT NULL AS arr_delay
),
cells AS MATERIALIZED (
    SELECT *
    FROM (SELECT row_number() OVER () AS row_id, COLUMNS(*)::DOUBLE FROM measures)
    UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (row_id))))
),
pairs AS (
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
),
partners AS (
    SELECT
        *,
        CASE 'late_15' WHEN column_a THEN column_b WHEN column_b THEN column_a END AS partner,
        NOT regexp_matches(partner, '^late_|_delay$') AS is_weather
    FROM pairs
)
SELECT
    column_a,
    column_b,
    n_pairs,
    r,
    CASE WHEN is_weather THEN row_number() OVER (
        PARTITION BY is_weather ORDER BY round(r, 9) DESC NULLS LAST, partner
    )::INT END AS late_15_order
FROM partners
