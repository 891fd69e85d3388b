-- For each of three countries, the 20 zones that its field team should clear first.
WITH markets AS (
    SELECT country_code, min(market_id) AS market_id
    FROM dim_market
    WHERE country_code IN ('XA', 'XB', 'XC')
    GROUP BY ALL
), demand AS (
    SELECT market_id, start_zone_id AS zone_id, count(*) AS started
    FROM rides
    WHERE ride_date = '2025-03-15' AND start_zone_id IS NOT NULL
    GROUP BY ALL
), peaks AS (
    SELECT market_id, max(started) AS peak FROM demand GROUP BY ALL
), supply AS (
    SELECT country_code, market_id, zone_id, count(*) AS snapshots, avg((status = 'available')::INT) AS idle
    FROM scooter_status JOIN markets USING (market_id)
    WHERE snapshot_date = '2025-03-15'
    GROUP BY ALL
), scored AS (
    SELECT *, idle * greatest(peak - coalesce(started, 0), 0.1) / sqrt(snapshots + 1) AS score
    FROM supply LEFT JOIN demand USING (market_id, zone_id) LEFT JOIN peaks USING (market_id)
)
SELECT
    country_code,
    (row_number() OVER ranking)::INT AS priority,
    zone_id, zone_name, zone_type, center_lat, center_lon,
    round_even(idle::DECIMAL(38, 11), 4)::DOUBLE AS idle_pct,
    coalesce(started, 0) AS daily_rides,
    round_even(score::DECIMAL(38, 11), 4)::DOUBLE AS rebalancing_score,
    CASE WHEN round(score, 9) > 0.5 THEN 'urgent' WHEN round(score, 9) > 0.2 THEN 'medium' ELSE 'low' END
        AS action
FROM scored JOIN dim_zone USING (zone_id)
WINDOW ranking AS (PARTITION BY country_code ORDER BY round(score, 9) DESC, zone_name, zone_type, zone_id)
QUALIFY priority <= 20
