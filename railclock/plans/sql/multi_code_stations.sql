SELECT
    station_name,
    uic_codes,
    segments,
    coalesce(len(string_split(uic_codes, ';')), 0)::INT AS n_codes,
    list_min(string_split(segments, ';')) AS segment
FROM stations_raw
WHERE contains(uic_codes, ';') OR contains(segments, ';')
