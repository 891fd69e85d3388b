-- The typed values of every good line of the landed status files.
WITH wanted (file_name, name, type, required) AS (
    VALUES
        ('scooter_status.csv', 'snapshot_at', 'timestamp', true),
        ('scooter_status.csv', 'scooter_id', 'string', true),
        ('scooter_status.csv', 'market_id', 'bigint', true),
        ('scooter_status.csv', 'zone_id', 'bigint', false),
        ('scooter_status.csv', 'lat', 'double', false),
        ('scooter_status.csv', 'lon', 'double', false),
        ('scooter_status.csv', 'battery_pct', 'int', false),
        ('scooter_status.csv', 'status', 'string', true),
        ('scooter_status.csv', 'snapshot_date', 'date', true)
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
)
SELECT
    delivery_id,
    line_no,
    timezone('UTC', left(any_value(cell) FILTER (fits AND name = 'snapshot_at'), 19)::TIMESTAMP) AS snapshot_at,
    any_value(cell) FILTER (fits AND name = 'scooter_id') AS scooter_id,
    (any_value(cell) FILTER (fits AND name = 'market_id'))::BIGINT AS market_id,
    (any_value(cell) FILTER (fits AND name = 'zone_id'))::BIGINT AS zone_id,
    (any_value(cell) FILTER (fits AND name = 'lat'))::DOUBLE AS lat,
    (any_value(cell) FILTER (fits AND name = 'lon'))::DOUBLE AS lon,
    (any_value(cell) FILTER (fits AND name = 'battery_pct'))::INT AS battery_pct,
    any_value(cell) FILTER (fits AND name = 'status') AS status,
    left(any_value(cell) FILTER (fits AND name = 'snapshot_date'), 10)::DATE AS snapshot_date
FROM cells
GROUP BY delivery_id, line_no
HAVING bool_and(readable AND fits)
