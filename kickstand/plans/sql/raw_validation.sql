-- The required files and columns that each landed delivery lacks.
WITH required (file_name, needed) AS (
    VALUES
        ('rides.csv', ['ride_id', 'user_id', 'scooter_id', 'market_id', 'start_zone_id', 'end_zone_id',
            'started_at', 'ended_at', 'distance_m', 'duration_sec', 'fare_local', 'fare_usd', 'ride_date']),
        ('scooter_status.csv', ['snapshot_at', 'scooter_id', 'market_id', 'zone_id', 'lat', 'lon',
            'battery_pct', 'status', 'snapshot_date']),
        ('maintenance.csv', ['event_id', 'scooter_id', 'market_id', 'zone_id', 'started_at', 'ended_at',
            'downtime_hours', 'issue_type', 'event_date'])
), expected AS (
    SELECT DISTINCT delivery_id, unnest(['rides.csv', 'scooter_status.csv', 'maintenance.csv']) AS file_name
    FROM landing_lines
), files AS (
    SELECT
        delivery_id,
        file_name,
        [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(
                ',' || coalesce(max(line_text) FILTER (line_no = 1), ''), ',("(?:[^"]|"")*"|[^,]*)', 1
            )
        ] AS header,
        count(*) FILTER (line_no > 1 AND line_text <> '') AS filled
    FROM landing_lines
    GROUP BY delivery_id, file_name
)
SELECT
    delivery_id,
    file_name,
    CASE
        WHEN header IS NULL THEN 'missing_file'
        WHEN list_has_all(header, needed) THEN 'ok'
        ELSE 'missing_columns'
    END AS verdict,
    CASE WHEN header IS NOT NULL THEN
        coalesce(array_to_string(list_sort([name FOR name IN needed IF name NOT IN header]), ','), '')
    END AS missing_columns,
    CASE WHEN header IS NOT NULL THEN
        coalesce(array_to_string(
            list_sort(list_distinct([name FOR name IN header IF name <> '' AND name NOT IN needed])), ','
        ), '')
    END AS extra_columns,
    coalesce(filled, 0) AS data_lines
FROM expected JOIN required USING (file_name) LEFT JOIN files USING (delivery_id, file_name)
