-- uses: located_trips
WITH sections AS (
    UNPIVOT (
        SELECT
            file_year, arr_delay, dest_region, origin_region, origin_segment, arr_activity,
            operator_name, month::VARCHAR AS month, weekday::VARCHAR AS weekday
        FROM located_trips
    ) ON COLUMNS(* EXCLUDE (file_year, arr_delay)) INTO NAME section VALUE group_value
),
figures AS (
    SELECT
        file_year,
        section,
        group_value,
        count(*) AS n_trips,
        avg(arr_delay) AS mean_delay,
        median(arr_delay) AS median_delay,
        avg((arr_delay >= 5)::INT) AS late_rate_5,
        avg((arr_delay >= 10)::INT) AS late_rate_10,
        avg((arr_delay >= 15)::INT) AS late_rate_15,
        avg((arr_delay >= 30)::INT) AS late_rate_30,
        avg((arr_delay >= 60)::INT) AS late_rate_60
    FROM sections
    GROUP BY ALL
)
SELECT
    *,
    sum(n_trips) OVER (PARTITION BY file_year, section)::BIGINT AS section_trips,
    row_number() OVER (
        PARTITION BY file_year, section
        ORDER BY
            if(section IN ('dest_region', 'origin_region'), late_rate_15, 0) DESC,
            if(section IN ('arr_activity', 'operator_name'), late_rate_5, 0) DESC,
            if(section IN ('month', 'weekday'), TRY_CAST(group_value AS INT), 0),
            group_value
    )::INT AS sort_order
FROM figures
