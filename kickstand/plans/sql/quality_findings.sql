-- The five checks of the quality gate.
WITH findings (check_name, table_name, observed) AS (
    SELECT 'duplicate_ride_ids', 'rides', count(*) - count(DISTINCT ride_id) FROM rides
    UNION ALL SELECT 'null_or_zero_fares', 'rides', count(*) FROM rides WHERE coalesce(fare_usd, 0) = 0
    UNION ALL SELECT 'not_empty', 'rides', count(*) FROM rides
    UNION ALL SELECT 'not_empty', 'scooter_status', count(*) FROM scooter_status
    UNION ALL SELECT 'not_empty', 'maintenance', count(*) FROM maintenance
)
SELECT *, (check_name = 'not_empty') = (observed > 0) AS passed FROM findings
