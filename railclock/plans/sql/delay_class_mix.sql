-- uses: trips
SELECT section, group_value, delay_class, count(*) AS n_trips
FROM (
    SELECT
        unnest(['duration_class', 'arr_hour', 'month']) AS section,
        unnest([duration_class, arr_hour::VARCHAR, month::VARCHAR]) AS group_value,
        len([edge FOR edge IN [-10, -5, 0, 5, 10, 15, 30, 60] IF edge <= arr_delay])::INT
            AS delay_class
    FROM trips
)
WHERE group_value IS NOT NULL
GROUP BY ALL
