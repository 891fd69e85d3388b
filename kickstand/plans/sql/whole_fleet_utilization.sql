-- Daily rides and revenue per scooter that reported or was ridden.
WITH reported AS (
    SELECT market_id, snapshot_date AS fleet_date, scooter_id, bool_or(status = 'available') AS available
    FROM scooter_status
    GROUP BY ALL
), used AS (
    SELECT
        market_id,
        ride_date AS fleet_date,
        scooter_id,
        count(*) AS ridden,
        sum(fare_usd::DECIMAL(18, 4)) AS revenue
    FROM rides
    GROUP BY ALL
)
SELECT
    market_id,
    fleet_date,
    count(*) AS fleet_scooters,
    count(ridden) AS ridden_scooters,
    count(*) FILTER (available AND ridden IS NULL) AS unused_available,
    coalesce(sum(ridden), 0)::BIGINT AS rides,
    coalesce(sum(ridden), 0) / count(*) AS rides_per_scooter,
    coalesce(sum(revenue), 0) / count(*) AS revenue_per_scooter
FROM reported FULL JOIN used USING (market_id, fleet_date, scooter_id)
GROUP BY ALL
