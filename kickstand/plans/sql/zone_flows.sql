-- The rides between each pair of zones, and their surplus over the way back.
WITH routes AS (
    SELECT
        market_id,
        start_zone_id,
        end_zone_id,
        count(*) AS rides,
        coalesce(sum(fare_usd::DECIMAL(18, 4)), 0)::DOUBLE AS revenue_usd
    FROM rides
    WHERE start_zone_id IS NOT NULL AND end_zone_id IS NOT NULL
    GROUP BY ALL
), ways_back (market_id, end_zone_id, start_zone_id, came_back) AS (
    SELECT market_id, start_zone_id, end_zone_id, rides FROM routes
)
SELECT
    routes.*,
    rides / sum(rides) OVER (PARTITION BY market_id, start_zone_id) AS share_of_origin,
    rides - coalesce(came_back, 0) AS net_rides
FROM routes LEFT JOIN ways_back USING (market_id, start_zone_id, end_zone_id)
