-- Each zone's share of its market's fleet today, and after ten steps along the routes ridden.
WITH RECURSIVE today AS (
    SELECT market_id, zone_id, count(*) / sum(count(*)) OVER (PARTITION BY market_id) AS share
    FROM scooter_status
    WHERE snapshot_date = '2025-03-16' AND zone_id IS NOT NULL
    GROUP BY market_id, zone_id
), routes AS (
    SELECT
        market_id,
        start_zone_id AS zone_id,
        end_zone_id,
        count(*) / sum(count(*)) OVER (PARTITION BY market_id, start_zone_id) AS chance
    FROM rides SEMI JOIN today USING (market_id)
    WHERE start_zone_id IS NOT NULL AND end_zone_id IS NOT NULL
    GROUP BY market_id, start_zone_id, end_zone_id
), walk (step, market_id, zone_id, share) AS (
    SELECT 0, * FROM today
    UNION ALL
    SELECT step + 1, market_id, coalesce(end_zone_id, zone_id), sum(share * coalesce(chance, 1))
    FROM walk LEFT JOIN routes USING (market_id, zone_id)
    WHERE step < 10
    GROUP BY ALL
), zones AS (
    SELECT market_id, zone_id FROM today
    UNION SELECT market_id, zone_id FROM routes
    UNION SELECT market_id, end_zone_id FROM routes
)
SELECT
    market_id,
    zone_id,
    coalesce(sum(share) FILTER (step = 0), 0) AS start_share,
    coalesce(sum(share) FILTER (step = 10), 0) AS final_share
FROM zones LEFT JOIN walk USING (market_id, zone_id)
GROUP BY ALL
