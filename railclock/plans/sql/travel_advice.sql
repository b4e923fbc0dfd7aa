-- uses: regional_trips, regional_weather, hazard_days
WITH choices AS (
    SELECT service, late_5, 'morning_not_evening' AS advice, hour(dep_scheduled) < 12 AS follows
    FROM regional_trips
    WHERE hour(dep_scheduled) IN (6, 7, 8, 16, 17, 18, 19)
    UNION ALL
    SELECT service, late_5, 'weekend_not_friday', weekday != 4
    FROM regional_trips
    WHERE weekday IN (4, 5, 6)
    UNION ALL
    SELECT service, late_5, 'under_500_km', distance_m < 500000 FROM regional_trips
    UNION ALL
    SELECT service, late_5, 'mild_weather', NOT EXISTS (
        FROM hazard_days AS h WHERE h.region_name = t.region_name AND h.obs_date = t.service_date
    ) AS is_mild
    FROM regional_trips AS t
    JOIN regional_weather AS w ON w.region_name = t.region_name AND w.obs_date = t.service_date
    WHERE NOT is_mild OR list_count([max_c, rain_mm, gust_kmh]) = 3
),
counts AS (
    SELECT
        service,
        advice,
        count(*) FILTER (follows) AS n_following,
        count(*) FILTER (NOT follows) AS n_ignoring,
        count(*) FILTER (follows AND late_5) AS late_following,
        count(*) FILTER (NOT follows AND late_5) AS late_ignoring
    FROM choices
    GROUP BY ALL
),
errors AS (
    SELECT *, CASE WHEN late_following > 0 AND late_ignoring > 0 THEN
        sqrt((1 / late_following - 1 / n_following) + (1 / late_ignoring - 1 / n_ignoring))
    END AS log_error
    FROM counts
)
SELECT
    service, advice, n_following, n_ignoring,
    late_following / nullif(n_following, 0) AS following_rate,
    late_ignoring / nullif(n_ignoring, 0) AS ignoring_rate,
    following_rate / nullif(ignoring_rate, 0) AS risk_ratio,
    risk_ratio * exp(-1.96 * log_error) AS ratio_low,
    risk_ratio * exp(1.96 * log_error) AS ratio_high,
    CASE WHEN ratio_high < 1 THEN 'helps' WHEN ratio_low > 1 THEN 'harms' ELSE 'unclear' END
        AS verdict
FROM errors
