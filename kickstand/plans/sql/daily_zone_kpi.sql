-- The ride measures of every start zone and day.
SELECT
    ride_date AS kpi_date,
    market_id,
    start_zone_id AS zone_id,
    count(*) AS ride_count,
    coalesce(sum(fare_usd::DECIMAL(18, 4)), 0)::DOUBLE AS revenue_usd,
    avg(duration_sec) AS avg_duration_sec,
    avg(distance_m) AS avg_distance_m,
    count(DISTINCT user_id) AS unique_users,
    count(*) / count(DISTINCT scooter_id) AS utilization_rate
FROM rides
GROUP BY ALL
