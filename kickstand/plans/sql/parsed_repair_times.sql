-- The times and dates of the landed repair lines, and how many of them do not parse.
WITH wanted (file_name, name, type, required) AS (
    VALUES
        ('maintenance.csv', 'started_at', 'timestamp', false),
        ('maintenance.csv', 'ended_at', 'timestamp', false),
        ('maintenance.csv', 'event_date', 'date', false)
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
    timezone('UTC', left(any_value(cell) FILTER (fits AND name = 'started_at'), 19)::TIMESTAMP) AS started_at,
    timezone('UTC', left(any_value(cell) FILTER (fits AND name = 'ended_at'), 19)::TIMESTAMP) AS ended_at,
    left(any_value(cell) FILTER (fits AND name = 'event_date'), 10)::DATE AS event_date,
    (count(*) FILTER (NOT fits))::INT AS bad_fields
FROM cells
GROUP BY delivery_id, line_no
HAVING bool_and(readable)
