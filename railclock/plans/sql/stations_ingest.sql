-- uses: stations
SELECT * FROM stations
