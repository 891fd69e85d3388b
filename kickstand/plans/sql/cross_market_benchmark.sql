-- The cities of two countries side by side.
SELECT
    country_code,
    city,
    count(*) AS total_rides,
    round_even(coalesce(sum(fare_usd::DECIMAL(18, 4)), 0), 2)::DOUBLE AS revenue_usd,
    round_even((avg(duration_sec) / 60)::DECIMAL(38, 11), 2)::DOUBLE AS avg_duration_min,
    round_even(avg(distance_m)::DECIMAL(38, 11), 0)::DOUBLE AS avg_distance_m,
    count(DISTINCT user_id) AS unique_users,
    round_even((count(*) / count(DISTINCT scooter_id))::DECIMAL(38, 11), 2)::DOUBLE AS rides_per_scooter
FROM rides JOIN dim_market USING (market_id)
WHERE country_code IN ('XA', 'XC') AND ride_date BETWEEN '2025-02-14' AND '2025-03-16'
GROUP BY ALL
