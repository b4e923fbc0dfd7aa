-- uses: marked_events
WITH timed AS (
    SELECT *, epoch_us(observed_at) - epoch_us(scheduled_at) AS late
    FROM marked_events
    WHERE event_type IN ('A', 'D', 'P', 'I')
        AND COLUMNS([
            'trip_id', 'service_date', 'train_number', 'origin_code', 'origin_name', 'dest_code',
            'dest_name', 'operator_name', 'point_rank', 'point_code', 'scheduled_at', 'observed_at'
        ]) IS NOT NULL
),
points AS (
    SELECT
        trip_key,
        trip_id,
        service_date,
        dest_code,
        point_rank,
        min(source_order) AS stop_order,
        arg_min(point_code, source_order) AS point_code,
        arg_min(hour(observed_at), source_order) FILTER (event_type IN ('D', 'P', 'I')) AS dep_hour,
        bool_or(event_type IN ('A', 'D')) AS is_call,
        arg_min(late, source_order) FILTER (event_type IN ('A', 'P', 'I')) AS late_in,
        arg_min(late, source_order) FILTER (event_type IN ('D', 'P', 'I')) AS late_out
    FROM timed
    GROUP BY ALL
)
SELECT
    here.*,
    here.late_in / 60e6 AS in_delay,
    here.late_out / 60e6 AS out_delay,
    previous.point_code AS prev_point_code,
    (here.late_in - previous.late_out) / 60e6 AS delay_gain
FROM points AS here
LEFT JOIN points AS previous
    ON previous.trip_key = here.trip_key AND previous.point_rank = here.point_rank::BIGINT - 1
