-- The 20 scooters of a country with the most repair downtime.
WITH facts AS (
    SELECT scooter_id, event_date AS day, downtime_hours::DECIMAL(18, 4) AS hours FROM maintenance
    UNION ALL BY NAME
    SELECT scooter_id, snapshot_date AS day, (status = 'available')::INT AS idle FROM scooter_status
    UNION ALL BY NAME
    SELECT scooter_id, ride_date AS day, ride_id FROM rides
)
SELECT
    scooter_id,
    model,
    coalesce(sum(hours), 0)::DOUBLE AS maintenance_downtime_hours,
    coalesce(nullif(max(idle), 0), CASE WHEN count(idle) = 0 THEN 0 END)::DOUBLE AS avg_idle_pct,
    count(ride_id) AS ride_count,
    coalesce(avg(idle), 0) AS idle_share
FROM dim_scooter
JOIN dim_market USING (market_id)
LEFT JOIN (FROM facts WHERE day BETWEEN '2025-02-14' AND '2025-03-16') USING (scooter_id)
WHERE country_code = 'XA'
GROUP BY ALL
ORDER BY maintenance_downtime_hours DESC, avg_idle_pct DESC NULLS LAST, scooter_id
LIMIT 20
