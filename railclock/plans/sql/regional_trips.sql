-- uses: trips, station_regions
SELECT trips.*, region_name
FROM trips
LEFT JOIN station_regions ON station_code = dest_code
