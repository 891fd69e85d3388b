-- The 25 zones of a country with the highest idle percentage on one day.
SELECT
    scooter_status.market_id,
    zone_id,
    zone_name,
    zone_type,
    count(*) AS total_snapshots,
    count(*) FILTER (status = 'available') AS idle_snapshots,
    round_even((100 * avg((status = 'available')::INT))::DECIMAL(38, 11), 2)::DOUBLE AS idle_pct,
    round_even(avg(battery_pct)::DECIMAL(38, 11), 1)::DOUBLE AS avg_battery_pct
FROM scooter_status JOIN dim_market USING (market_id) JOIN dim_zone USING (zone_id)
WHERE country_code = 'XA' AND snapshot_date = '2025-03-15'
GROUP BY ALL
ORDER BY idle_pct DESC, zone_name, zone_type, scooter_status.market_id, zone_id
LIMIT 25
