-- uses: regional_weather
SELECT
    year(obs_date)::INT AS obs_year,
    month(obs_date)::INT AS month,
    region_name,
    count(*) AS n_days,
    avg(gust_kmh) AS gust_kmh,
    avg(max_c) AS max_c,
    avg(min_c) AS min_c,
    avg(rain_mm) AS rain_mm,
    avg(snow_cm) AS snow_cm
FROM regional_weather
GROUP BY ALL
