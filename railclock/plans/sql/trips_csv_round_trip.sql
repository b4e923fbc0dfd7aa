-- uses: trips
SELECT * FROM trips
