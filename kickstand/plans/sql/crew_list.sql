-- The 20 zones that one country's field team should clear first.
WITH market AS (
    SELECT min(market_id) AS market_id FROM dim_market WHERE country_code = 'XA'
), demand AS (
    SELECT start_zone_id AS zone_id, count(*) AS started
    FROM rides SEMI JOIN market USING (market_id)
    WHERE ride_date = '2025-03-15' AND start_zone_id IS NOT NULL
    GROUP BY ALL
), supply AS (
    SELECT zone_id, count(*) AS snapshots, avg((status = 'available')::INT) AS idle
    FROM scooter_status SEMI JOIN market USING (market_id)
    WHERE snapshot_date = '2025-03-15'
    GROUP BY ALL
), scored AS (
    SELECT
        *,
        idle * greatest((SELECT max(started) FROM demand) - coalesce(started, 0), 0.1)
            / sqrt(snapshots + 1) AS score
    FROM supply JOIN dim_zone USING (zone_id) LEFT JOIN demand USING (zone_id)
)
SELECT
    zone_name, zone_type, center_lat, center_lon,
    round_even(idle::DECIMAL(38, 11), 4)::DOUBLE AS idle_pct,
    coalesce(started, 0) AS daily_rides,
    round_even(score::DECIMAL(38, 11), 4)::DOUBLE AS rebalancing_score,
    CASE WHEN round(score, 9) > 0.5 THEN 'urgent' WHEN round(score, 9) > 0.2 THEN 'medium' ELSE 'low' END
        AS action
FROM scored
ORDER BY round(score, 9) DESC, zone_name, zone_type, zone_id
LIMIT 20
