-- uses: lowland_observations, weather_site_regions
SELECT
    region_name,
    obs_date,
    max(gust_kn) * 1.852 AS gust_kmh,
    (max(max_f) - 32) * 5 / 9 AS max_c,
    (min(min_f) - 32) * 5 / 9 AS min_c,
    avg(rain_in) * 25.4 AS rain_mm,
    avg(snow_in) * 2.54 AS snow_cm,
    avg(visibility_mi) * 1.60934 AS visibility_km,
    bool_or(flags[1] = '1') AS frost,
    bool_or(flags[2] = '1') AS rain,
    bool_or(flags[3] = '1') AS snow,
    bool_or(flags[4] = '1') AS hail,
    bool_or(flags[5] = '1') AS thunder,
    bool_or(flags[6] = '1') AS tornado,
    count(*) AS n_obs
FROM lowland_observations
JOIN weather_site_regions USING (lat, lon)
WHERE region_name IS NOT NULL AND obs_date IS NOT NULL
GROUP BY ALL
