WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM stations_raw) ON COLUMNS(*) INTO NAME item VALUE n_rows
)
SELECT 'filled' AS section, item, n_rows FROM filled
UNION ALL
SELECT 'missing', item, (SELECT count(*) FROM stations_raw) - n_rows FROM filled
UNION ALL
SELECT 'segments', segments, count(*) FROM stations_raw WHERE segments IS NOT NULL GROUP BY segments
