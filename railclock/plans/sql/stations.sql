WITH listed AS (
    SELECT
        *,
        unnest(coalesce(string_split(uic_codes, ';'), [NULL])) AS uic_code,
        [
            CASE
                WHEN regexp_full_match(piece, ' *[+-]?(\d+\.?\d*|\.\d+) *')
                THEN TRY_CAST(piece AS DOUBLE)
            END
            FOR piece IN string_split(geo_position, ',')
        ] AS degrees
    FROM stations_raw
),
every_station AS (
    SELECT
        right(uic_code, 6) AS station_code,
        station_name,
        short_code,
        list_min(string_split(segments, ';')) AS segment,
        commune_code,
        uic_code,
        degrees[1] AS lat,
        degrees[2] AS lon,
        left(commune_code, 2) AS department_code
    FROM listed
    UNION ALL BY NAME
    SELECT * FROM extra_stations
)
SELECT * FROM every_station LEFT JOIN departments USING (department_code)
