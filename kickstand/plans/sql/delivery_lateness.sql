-- The rows of each fact and market by days of delay, and the share that had arrived by then.
WITH delays (table_name, market_id, days_late) AS (
    SELECT 'rides', market_id, delivered_on - ride_date FROM rides
    UNION ALL SELECT 'scooter_status', market_id, delivered_on - snapshot_date FROM scooter_status
    UNION ALL SELECT 'maintenance', market_id, delivered_on - event_date FROM maintenance
)
SELECT table_name, market_id, days_late::INT AS days_late, count(*) AS row_count, share_complete
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY table_name, market_id ORDER BY days_late) AS share_complete
    FROM delays
)
GROUP BY ALL
