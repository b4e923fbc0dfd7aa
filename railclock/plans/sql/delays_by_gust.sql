-- uses: labelled_weather_classes
SELECT * EXCLUDE (factor) FROM labelled_weather_classes WHERE factor = 'gust_kmh'
