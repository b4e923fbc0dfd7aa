WITH pieces AS (
    SELECT
        *,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),') AS pieces,
        line_order = min(line_order) OVER (PARTITION BY file_name) AS is_header
    FROM stop_event_lines
),
records AS (
    SELECT
        *,
        CASE WHEN array_to_string(pieces, '') = line_text || ',' THEN [
            if(piece[1] = '"', replace(piece[2:-3], '""', '"'), left(piece, -1))
            FOR piece IN pieces
        ] END AS fields
    FROM pieces
),
shaped AS (
    SELECT
        line.*,
        head.fields AS headers,
        CASE
            WHEN NOT coalesce(list_has_all(head.fields, [
                'id_circ', 'date_circ', 'num_marche', 'code_ci_origine', 'lib_ci_origine',
                'code_ci_destination', 'lib_ci_destination', 'ui', 'lib_ui', 'tct', 'lib_tct',
                'code_ci_jalon', 'distance_cumul', 'type_horaire', 'id_engin', 'mode_traction',
                'dh_the_jalon', 'dh_obs_jalon', 'dh_est_jalon'
            ]), false) THEN 'bad_header'
            WHEN len(line.fields) IS DISTINCT FROM len(head.fields) THEN 'bad_shape'
        END AS fault
    FROM records AS line
    JOIN records AS head ON head.file_name = line.file_name AND head.is_header
    WHERE NOT line.is_header
),
cells AS (
    SELECT
        *,
        CASE
            WHEN header = 'date_circ' THEN
                regexp_full_match(value, '\d{4}-\d\d-\d\d')
                AND TRY_CAST(value AS DATE) >= DATE '0001-01-01'
            WHEN header IN ('dh_the_jalon', 'dh_obs_jalon', 'dh_est_jalon') THEN
                regexp_full_match(value, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND TRY_CAST(value AS TIMESTAMP) >= DATE '0001-01-01'
            WHEN header = 'distance_cumul' THEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)')
            ELSE true
        END IS TRUE AS is_valid
    FROM (
        SELECT line_order, unnest(headers) AS header, unnest(fields) AS value
        FROM shaped
        WHERE fault IS NULL
    )
    WHERE value NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null')
),
judged AS (
    SELECT
        line_order,
        file_name,
        service,
        file_year,
        coalesce(
            fault,
            if(line_order IN (SELECT line_order FROM cells WHERE NOT is_valid), 'bad_value', 'ok')
        ) AS status
    FROM shaped
),
typed AS (
    SELECT
        line_order,
        max(value) FILTER (header = 'id_circ') AS trip_id,
        (max(value) FILTER (header = 'date_circ'))::DATE AS service_date,
        max(value) FILTER (header = 'num_marche') AS train_number,
        max(value) FILTER (header = 'code_ci_origine') AS origin_code,
        max(value) FILTER (header = 'lib_ci_origine') AS origin_name,
        max(value) FILTER (header = 'code_ci_destination') AS dest_code,
        max(value) FILTER (header = 'lib_ci_destination') AS dest_name,
        max(value) FILTER (header = 'ui') AS operator_code,
        max(value) FILTER (header = 'lib_ui') AS operator_name,
        max(value) FILTER (header = 'tct') AS activity_code,
        max(value) FILTER (header = 'lib_tct') AS activity,
        max(value) FILTER (header = 'code_ci_jalon') AS point_code,
        (max(value) FILTER (header = 'distance_cumul'))::DOUBLE AS distance_m,
        max(value) FILTER (header = 'type_horaire') AS event_type,
        max(value) FILTER (header = 'id_engin') AS engine,
        max(value) FILTER (header = 'mode_traction') AS traction,
        (max(value) FILTER (header = 'dh_the_jalon'))::TIMESTAMP AS scheduled_at,
        (max(value) FILTER (header = 'dh_obs_jalon'))::TIMESTAMP AS observed_at,
        (max(value) FILTER (header = 'dh_est_jalon'))::TIMESTAMP AS estimated_at
    FROM cells
    WHERE line_order IN (SELECT line_order FROM judged WHERE status = 'ok')
    GROUP BY line_order
)
SELECT * FROM judged LEFT JOIN typed USING (line_order)
