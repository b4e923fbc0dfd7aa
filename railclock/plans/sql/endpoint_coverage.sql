-- uses: endpoints
WITH ids AS (
    SELECT service, file_year, trip_id, if(min(role) = max(role), min(role), 'both') AS roles
    FROM endpoints
    GROUP BY ALL
)
SELECT
    service,
    file_year,
    count(*) AS n_trip_ids,
    count(*) FILTER (roles = 'both') AS n_both,
    count(*) FILTER (roles = 'departure') AS n_departure_only,
    count(*) FILTER (roles = 'arrival') AS n_arrival_only,
    avg((roles <> 'both')::INT) AS partial_share
FROM ids
GROUP BY ALL
