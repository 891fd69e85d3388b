-- The typed values of every good line of the landed ride files.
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
        ('rides.csv', 'ride_date', 'date', true)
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
    any_value(cell) FILTER (fits AND name = 'ride_id') AS ride_id,
    any_value(cell) FILTER (fits AND name = 'user_id') AS user_id,
    any_value(cell) FILTER (fits AND name = 'scooter_id') AS scooter_id,
    (any_value(cell) FILTER (fits AND name = 'market_id'))::BIGINT AS market_id,
    (any_value(cell) FILTER (fits AND name = 'start_zone_id'))::BIGINT AS start_zone_id,
    (any_value(cell) FILTER (fits AND name = 'end_zone_id'))::BIGINT AS end_zone_id,
    timezone('UTC', left(any_value(cell) FILTER (fits AND name = 'started_at'), 19)::TIMESTAMP) AS started_at,
    timezone('UTC', left(any_value(cell) FILTER (fits AND name = 'ended_at'), 19)::TIMESTAMP) AS ended_at,
    (any_value(cell) FILTER (fits AND name = 'distance_m'))::BIGINT AS distance_m,
    (any_value(cell) FILTER (fits AND name = 'duration_sec'))::BIGINT AS duration_sec,
    (any_value(cell) FILTER (fits AND name = 'fare_local'))::DOUBLE AS fare_local,
    (any_value(cell) FILTER (fits AND name = 'fare_usd'))::DOUBLE AS fare_usd,
    left(any_value(cell) FILTER (fits AND name = 'ride_date'), 10)::DATE AS ride_date
FROM cells
GROUP BY delivery_id, line_no
HAVING bool_and(readable AND fits)
