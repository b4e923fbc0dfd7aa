-- uses: trips
SELECT
    dep_order,
    dense_rank() OVER (ORDER BY trip_id) - 1 AS trip_id_index,
    dense_rank() OVER (ORDER BY train_number) - 1 AS train_number_index,
    dense_rank() OVER (ORDER BY origin_code) - 1 AS origin_code_index,
    dense_rank() OVER (ORDER BY origin_name) - 1 AS origin_name_index,
    dense_rank() OVER (ORDER BY dest_code) - 1 AS dest_code_index,
    dense_rank() OVER (ORDER BY dest_name) - 1 AS dest_name_index,
    dense_rank() OVER (ORDER BY operator_name) - 1 AS operator_name_index,
    dense_rank() OVER (ORDER BY dep_activity) - 1 AS dep_activity_index,
    dense_rank() OVER (ORDER BY arr_activity) - 1 AS arr_activity_index,
    dense_rank() OVER (ORDER BY dep_engine) - 1 AS dep_engine_index,
    dense_rank() OVER (ORDER BY arr_engine) - 1 AS arr_engine_index,
    coalesce(list_position(['<1h30', '1h30-3h', '>3h'], duration_class), 0)::BIGINT - 1
        AS duration_class_index
FROM trips
