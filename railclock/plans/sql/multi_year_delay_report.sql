-- uses: located_trips
WITH sections AS (
    UNPIVOT (
        SELECT
            service, arr_delay, unnest([5, 10, 15, 30, 60]) AS threshold,
            dest_region, weekday::VARCHAR AS weekday, dep_hour::VARCHAR AS dep_hour
        FROM located_trips
    ) ON dest_region, weekday, dep_hour INTO NAME section VALUE group_value
),
figures AS (
    SELECT
        service,
        section,
        group_value,
        threshold,
        avg((arr_delay >= threshold)::INT) AS late_rate,
        count(*) AS n_trips,
        section <> 'dep_hour' OR count(*) > 20000 AS enough_trips
    FROM sections
    GROUP BY service, section, group_value, threshold
)
SELECT
    *,
    sum(if(enough_trips, n_trips, 0))
        OVER (PARTITION BY service, section, threshold)::BIGINT AS section_trips
FROM figures
