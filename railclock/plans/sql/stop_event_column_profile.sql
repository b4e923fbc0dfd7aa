WITH figures AS (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM stop_events)
    ON COLUMNS(*) INTO NAME column_name VALUE counts
)
SELECT
    column_name,
    CASE
        WHEN column_name = 'source_order' THEN 'bigint'
        WHEN column_name IN ('file_year', 'point_rank') THEN 'int'
        WHEN column_name = 'service_date' THEN 'date'
        WHEN column_name = 'distance_m' THEN 'double'
        WHEN ends_with(column_name, '_at') THEN 'timestamp_ntz'
        ELSE 'string'
    END AS data_type,
    counts[1] AS n_rows,
    counts[1] - counts[2] AS n_null,
    counts[2] AS n_filled,
    counts[3] AS n_distinct
FROM figures
