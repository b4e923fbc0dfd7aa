-- uses: regional_weather
SELECT region_name, obs_date, 'heat' AS hazard FROM regional_weather WHERE max_c >= 35
UNION ALL SELECT region_name, obs_date, 'cold' FROM regional_weather WHERE max_c < 5
UNION ALL SELECT region_name, obs_date, 'heavy_rain' FROM regional_weather WHERE rain_mm >= 15
UNION ALL SELECT region_name, obs_date, 'gale' FROM regional_weather WHERE gust_kmh >= 80
