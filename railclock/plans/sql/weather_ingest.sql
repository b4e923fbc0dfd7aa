-- uses: regional_weather
SELECT * EXCLUDE (n_obs) FROM regional_weather
