-- The size, date range and scooters of each fact per month and market.
WITH facts AS (
    SELECT 'fact_rides' AS table_name, ride_date AS day, market_id, scooter_id FROM rides
    UNION ALL
    SELECT 'fact_scooter_status', snapshot_date, market_id, scooter_id FROM scooter_status
    UNION ALL
    SELECT 'fact_maintenance', event_date, market_id, scooter_id FROM maintenance
)
SELECT
    table_name,
    strftime(day, '%Y%m')::INT AS month_key,
    market_id,
    count(*) AS row_count,
    min(day) AS first_date,
    max(day) AS last_date,
    count(DISTINCT scooter_id) AS scooters
FROM facts
GROUP BY ALL
