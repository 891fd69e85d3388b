-- The outcome of each landed delivery, and the rows staged from those that are sound.
WITH wanted (file_name, name, type, required) AS (
    VALUES
        ('rides.csv', 'ride_id', 'string', true),
        ('rides.csv', 'user_id', 'string', false),
        ('rides.csv', 'scooter_id', 'string', true),
        ('rides.csv', 'market_id', 'bigint', true),
        ('rides.csv', 'start_zone_id', 'bigint', false),
        ('rides.csv', 'end_zone_id', 'bigint', false),
        ('rides.csv', 'started_at', 'timestamp', true),
        ('rides.csv', 'ended_at', 'timestamp', false),
        ('rides.csv', 'distance_m', 'bigint', false),
        ('rides.csv', 'duration_sec', 'bigint', false),
        ('rides.csv', 'fare_local', 'double', false),
        ('rides.csv', 'fare_usd', 'double', false),
        ('rides.csv', 'ride_date', 'date', true),
        ('scooter_status.csv', 'snapshot_at', 'timestamp', true),
        ('scooter_status.csv', 'scooter_id', 'string', true),
        ('scooter_status.csv', 'market_id', 'bigint', true),
        ('scooter_status.csv', 'zone_id', 'bigint', false),
        ('scooter_status.csv', 'lat', 'double', false),
        ('scooter_status.csv', 'lon', 'double', false),
        ('scooter_status.csv', 'battery_pct', 'int', false),
        ('scooter_status.csv', 'status', 'string', true),
        ('scooter_status.csv', 'snapshot_date', 'date', true),
        ('maintenance.csv', 'event_id', 'string', true),
        ('maintenance.csv', 'scooter_id', 'string', true),
        ('maintenance.csv', 'market_id', 'bigint', true),
        ('maintenance.csv', 'zone_id', 'bigint', false),
        ('maintenance.csv', 'started_at', 'timestamp', true),
        ('maintenance.csv', 'ended_at', 'timestamp', false),
        ('maintenance.csv', 'downtime_hours', 'double', false),
        ('maintenance.csv', 'issue_type', 'string', false),
        ('maintenance.csv', 'event_date', 'date', true)
), split AS (
    SELECT
        *,
        [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] AS fields
    FROM landing_lines
), headers AS (
    SELECT delivery_id, file_name, fields AS header FROM split WHERE line_no = 1
), cells AS (
    SELECT
        *,
        name IN header AND len(fields) = len(header) AS readable,
        nullif(fields[list_position(header, name)], '') AS cell,
        CASE
            WHEN cell IS NULL THEN NOT required
            WHEN type = 'string' THEN true
            WHEN type = 'int' THEN regexp_full_match(cell, '-?\d+') AND try_cast(cell AS INT) IS NOT NULL
            WHEN type = 'bigint' THEN regexp_full_match(cell, '-?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
            WHEN type = 'double' THEN regexp_full_match(cell, '-?\d+(\.\d+)?')
                AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false)
            ELSE regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
                AND coalesce(try_cast(cell[:10] AS DATE) >= '0001-01-01', false)
        END AS fits
    FROM split JOIN headers USING (delivery_id, file_name) JOIN wanted USING (file_name)
    WHERE line_no > 1 AND line_text <> ''
), complete AS (
    SELECT delivery_id
    FROM headers JOIN wanted USING (file_name)
    WHERE name IN header
    GROUP BY ALL
    HAVING count(*) = (SELECT count(*) FROM wanted)
), outcomes AS (
    SELECT
        delivery_id,
        CASE
            WHEN count(DISTINCT file_name) FILTER (file_name IN (SELECT file_name FROM wanted)) < 3
                THEN 'missing_file'
            WHEN delivery_id NOT IN (FROM complete) THEN 'missing_columns'
            WHEN delivery_id IN (SELECT delivery_id FROM cells WHERE NOT (readable AND fits)) THEN 'bad_line'
            ELSE 'loaded'
        END AS outcome
    FROM landing_lines
    GROUP BY delivery_id
)
SELECT
    delivery_id,
    outcome,
    count(*) FILTER (outcome = 'loaded' AND file_name = 'rides.csv') AS rides_rows,
    count(*) FILTER (outcome = 'loaded' AND file_name = 'scooter_status.csv') AS status_rows,
    count(*) FILTER (outcome = 'loaded' AND file_name = 'maintenance.csv') AS maintenance_rows
FROM outcomes LEFT JOIN (FROM landing_lines WHERE line_no > 1 AND line_text <> '') USING (delivery_id)
GROUP BY ALL
