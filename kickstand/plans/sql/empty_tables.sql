-- The row count of each fact, and whether it has any.
WITH sizes (table_name, observed) AS (
    SELECT 'rides', count(*) FROM rides
    UNION ALL SELECT 'scooter_status', count(*) FROM scooter_status
    UNION ALL SELECT 'maintenance', count(*) FROM maintenance
)
SELECT 'not_empty' AS check_name, *, observed > 0 AS passed FROM sizes
