-- uses: timing_points, station_regions
SELECT
    region_name,
    count(*) AS n_calls,
    count(*) FILTER (point_code <> dest_code) AS n_intermediate,
    count(DISTINCT trip_key) AS n_trips,
    avg(in_delay) AS mean_delay,
    median(in_delay) AS median_delay,
    avg((in_delay >= 5)::INT) AS late_rate_5,
    avg((in_delay >= 10)::INT) AS late_rate_10,
    avg((in_delay >= 15)::INT) AS late_rate_15,
    avg((in_delay >= 30)::INT) AS late_rate_30,
    avg((in_delay >= 60)::INT) AS late_rate_60
FROM timing_points
JOIN station_regions ON station_code = point_code
WHERE is_call AND in_delay IS NOT NULL
GROUP BY ALL
