-- uses: timing_points
SELECT
    stop_order, trip_id, service_date, dest_code, point_rank, point_code,
    is_call, in_delay, out_delay, prev_point_code, delay_gain
FROM timing_points
