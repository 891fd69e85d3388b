-- The idle share and battery level of every zone and day.
SELECT
    snapshot_date,
    market_id,
    zone_id,
    count(*) AS total_snapshots,
    count(*) FILTER (status = 'available') AS idle_snapshots,
    avg((status = 'available')::INT) AS idle_hours_pct,
    avg(battery_pct) AS avg_battery_pct
FROM scooter_status
GROUP BY ALL
