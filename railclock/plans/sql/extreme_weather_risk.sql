-- uses: weather_trips
SELECT
    dest_region,
    hazard,
    count(*) FILTER (exposed) AS n_exposed,
    count(*) FILTER (NOT exposed) AS n_other,
    avg(late_15::INT) FILTER (exposed) AS exposed_rate,
    avg(late_15::INT) FILTER (NOT exposed) AS other_rate,
    exposed_rate / nullif(other_rate, 0) AS risk_ratio
FROM (
    SELECT
        dest_region,
        late_15,
        unnest(['heat', 'cold', 'heavy_rain', 'gale']) AS hazard,
        unnest([max_c >= 35, max_c < 5, rain_mm >= 15, gust_kmh >= 80]) AS exposed
    FROM weather_trips
)
WHERE exposed IS NOT NULL
GROUP BY dest_region, hazard
