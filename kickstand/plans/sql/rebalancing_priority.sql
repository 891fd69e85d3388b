-- The 20 zones of one market to clear of scooters first.
WITH market AS (
    SELECT market_id, city FROM dim_market WHERE country_code = 'XA' ORDER BY market_id LIMIT 1
), demand AS (
    SELECT start_zone_id AS zone_id, count(*) AS started
    FROM rides SEMI JOIN market USING (market_id)
    WHERE ride_date = '2025-03-15' AND start_zone_id IS NOT NULL
    GROUP BY ALL
), supply AS (
    SELECT city, zone_id, count(*) AS snapshots, avg((status = 'available')::INT) AS idle
    FROM scooter_status JOIN market USING (market_id)
    WHERE snapshot_date = '2025-03-15'
    GROUP BY ALL
), scored AS (
    SELECT
        *,
        coalesce(started, 0) AS daily_rides,
        coalesce((SELECT max(started) FROM demand), 0) - coalesce(started, 0) AS gap
    FROM supply JOIN dim_zone USING (zone_id) LEFT JOIN demand USING (zone_id)
)
SELECT
    city, zone_id, zone_name, zone_type, center_lat, center_lon,
    round_even(idle::DECIMAL(38, 11), 4)::DOUBLE AS idle_hours_pct,
    daily_rides,
    gap::DOUBLE AS demand_gap,
    round_even(score::DECIMAL(38, 11), 4)::DOUBLE AS rebalancing_score,
    CASE WHEN round(score, 9) > 0.5 THEN 'urgent' WHEN round(score, 9) > 0.2 THEN 'medium' ELSE 'low' END
        AS recommended_action
FROM (SELECT *, idle * greatest(gap, 0.1) / sqrt(snapshots + 1) AS score FROM scored)
ORDER BY round(score, 9) DESC, zone_name, zone_type, zone_id
LIMIT 20
