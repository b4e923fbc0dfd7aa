-- uses: trips
SELECT
    file_year,
    month,
    count(*) AS n_trips,
    avg((arr_delay >= 5)::INT) AS late_rate_5,
    avg((arr_delay >= 10)::INT) AS late_rate_10,
    avg((arr_delay >= 15)::INT) AS late_rate_15,
    avg((arr_delay >= 30)::INT) AS late_rate_30,
    avg((arr_delay >= 60)::INT) AS late_rate_60,
    (
        SELECT string_agg(DISTINCT note, '; ' ORDER BY note)
        FROM period_notes
        WHERE period_kind = 'month' AND note_year = file_year AND period_no = month
    ) AS notes
FROM trips
GROUP BY file_year, month
