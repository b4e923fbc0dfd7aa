WITH cells AS (
    SELECT
        unnest(['point_name', 'point_type', 'operator_name', 'activity', 'traction'])
            AS column_name,
        unnest([point_name, point_type, operator_name, activity, traction]) AS column_value
    FROM stop_events
)
SELECT
    column_name,
    row_number() OVER (
        PARTITION BY column_name ORDER BY count(*) DESC, column_value NULLS LAST
    ) AS sort_order,
    column_value,
    count(*) AS n_rows
FROM cells
WHERE column_value IS NOT NULL OR column_name = 'point_name'
GROUP BY column_name, column_value
