-- For each key column of each fact, the rows whose key is null or missing from its dimension.
WITH links (table_name, column_name, dimension) AS (
    VALUES
        ('rides', 'user_id', 'user'), ('rides', 'scooter_id', 'scooter'), ('rides', 'market_id', 'market'),
        ('rides', 'start_zone_id', 'zone'), ('rides', 'end_zone_id', 'zone'),
        ('scooter_status', 'scooter_id', 'scooter'), ('scooter_status', 'market_id', 'market'),
        ('scooter_status', 'zone_id', 'zone'),
        ('maintenance', 'scooter_id', 'scooter'), ('maintenance', 'market_id', 'market'),
        ('maintenance', 'zone_id', 'zone')
), members (dimension, id, known) AS (
    SELECT 'user', user_id, true FROM dim_user
    UNION ALL SELECT 'scooter', scooter_id, true FROM dim_scooter
    UNION ALL SELECT 'market', market_id::TEXT, true FROM dim_market
    UNION ALL SELECT 'zone', zone_id::TEXT, true FROM dim_zone
), facts AS (
    SELECT 'rides' AS table_name, 1 AS one, COLUMNS('(user|scooter|market|zone)_id')::TEXT FROM rides
    UNION ALL BY NAME
    SELECT 'scooter_status' AS table_name, 1 AS one, COLUMNS('_id')::TEXT FROM scooter_status
    UNION ALL BY NAME
    SELECT 'maintenance' AS table_name, 1 AS one, COLUMNS('(scooter|market|zone)_id')::TEXT FROM maintenance
), used AS (
    FROM facts UNPIVOT INCLUDE NULLS (
        id FOR column_name IN (user_id, scooter_id, market_id, zone_id, start_zone_id, end_zone_id)
    )
)
SELECT
    table_name,
    column_name,
    count(one) AS total_rows,
    count(one) - count(id) AS null_rows,
    count(id) FILTER (known IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (known IS NULL) AS orphan_values
FROM links LEFT JOIN used USING (table_name, column_name) LEFT JOIN members USING (dimension, id)
GROUP BY ALL
