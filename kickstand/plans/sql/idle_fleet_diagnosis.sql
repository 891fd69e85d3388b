-- Weekly supply, idle share and demand by market and zone type, beside the week before.
WITH types AS (
    SELECT zone_id, zone_type FROM dim_zone
), supply AS (
    SELECT
        market_id,
        zone_type,
        date_trunc('week', snapshot_date)::DATE AS week_start,
        count(*) AS snapshots,
        count(DISTINCT scooter_id) AS scooters,
        avg((status = 'available')::INT) AS idle_share
    FROM scooter_status JOIN types USING (zone_id) SEMI JOIN dim_market USING (market_id)
    GROUP BY ALL
), demand AS (
    SELECT market_id, zone_type, date_trunc('week', ride_date)::DATE AS week_start, count(*) AS ridden
    FROM rides JOIN types ON zone_id = start_zone_id
    GROUP BY ALL
), weeks AS (
    SELECT supply.*, coalesce(ridden, 0) AS rides
    FROM supply LEFT JOIN demand USING (market_id, zone_type, week_start)
), weeks_before (market_id, zone_type, week_start, prev_snapshots, prev_idle_share, prev_rides) AS (
    SELECT market_id, zone_type, week_start + 7, snapshots, idle_share, rides FROM weeks
)
SELECT * FROM weeks LEFT JOIN weeks_before USING (market_id, zone_type, week_start)
