-- Rides and revenue by city name and UTC hour.
SELECT
    city,
    hour(timezone('UTC', started_at))::INT AS hour_of_day,
    count(*) AS ride_count,
    round_even(coalesce(sum(fare_usd::DECIMAL(18, 4)), 0), 2)::DOUBLE AS revenue_usd
FROM rides JOIN dim_market USING (market_id)
WHERE ride_date BETWEEN '2025-02-14' AND '2025-03-16'
GROUP BY ALL
