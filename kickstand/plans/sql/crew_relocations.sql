-- The moves between a scooter's end zone and the start zone of its next trip.
WITH trips AS (
    SELECT DISTINCT scooter_id, started_at, ride_id, market_id, start_zone_id, end_zone_id FROM rides
), handovers AS (
    SELECT
        *,
        lag(end_zone_id) OVER (
            PARTITION BY scooter_id
            ORDER BY started_at, ride_id, market_id, start_zone_id NULLS FIRST, end_zone_id NULLS FIRST
        ) AS from_zone_id
    FROM trips
)
SELECT
    market_id,
    from_zone_id,
    start_zone_id AS to_zone_id,
    count(*) AS moves,
    count(DISTINCT scooter_id) AS scooters
FROM handovers
WHERE from_zone_id <> start_zone_id
GROUP BY ALL
