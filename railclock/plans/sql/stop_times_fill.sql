-- uses: marked_events
WITH timetabled AS (
    SELECT
        *,
        epoch_us(scheduled_at) AS planned,
        (epoch_us(observed_at) - planned) / 60e6 AS delay,
        row_number() OVER (PARTITION BY trip_key ORDER BY point_rank, scheduled_at, source_order)
            AS place,
        min(source_order) OVER (PARTITION BY trip_key) AS trip
    FROM marked_events
    WHERE event_type IN ('A', 'D', 'P', 'I')
        AND COLUMNS([
            'trip_id', 'service_date', 'train_number', 'origin_code', 'origin_name', 'dest_code',
            'dest_name', 'operator_name', 'point_rank', 'scheduled_at'
        ]) IS NOT NULL
),
anchors AS (SELECT * FROM timetabled WHERE observed_at IS NOT NULL)
SELECT
    gap.source_order, gap.trip_id, gap.point_rank, gap.point_code, gap.scheduled_at,
    b.source_order AS before_order,
    a.source_order AS after_order,
    CASE
        WHEN b.planned = gap.planned AND gap.planned = a.planned THEN b.delay
        WHEN b.planned <= gap.planned AND gap.planned <= a.planned
        THEN b.delay + (a.delay - b.delay) * (gap.planned - b.planned) / (a.planned - b.planned)
    END AS filled_delay,
    (epoch_us(gap.estimated_at) - gap.planned) / 60e6 AS source_delay
FROM timetabled AS gap
ASOF LEFT JOIN anchors AS b ON b.trip = gap.trip AND b.place < gap.place
ASOF LEFT JOIN anchors AS a ON a.trip = gap.trip AND a.place > gap.place
WHERE gap.observed_at IS NULL
