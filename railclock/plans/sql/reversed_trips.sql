-- uses: trips
SELECT * FROM trips WHERE observed_duration < 0
