WITH figures AS (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM regularity)
    ON COLUMNS(*) INTO NAME column_name VALUE counts
)
SELECT
    column_name,
    CASE
        WHEN column_name = 'month_start' THEN 'date'
        WHEN regexp_matches(column_name, '^(mean|pct)_') THEN 'double'
        WHEN regexp_matches(column_name, '_(scope|name|comment)$') THEN 'string'
        ELSE 'bigint'
    END AS data_type,
    counts[1] AS n_rows,
    counts[1] - counts[2] AS n_null,
    counts[2] AS n_filled,
    counts[3] AS n_distinct
FROM figures
