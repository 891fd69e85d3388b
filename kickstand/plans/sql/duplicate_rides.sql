-- The ride ids that occur more than once.
SELECT
    ride_id,
    count(*) - 1 AS surplus_rows,
    count(DISTINCT (
        user_id, scooter_id, market_id, start_zone_id, end_zone_id, started_at, ended_at,
        distance_m, duration_sec, fare_local, fare_usd, ride_date
    )) AS versions,
    min(delivered_on) AS first_delivered,
    max(delivered_on) AS last_delivered
FROM rides
GROUP BY ride_id
HAVING count(*) > 1
