-- Each market's revenue per ridden scooter and day.
WITH earned AS (
    SELECT
        market_id,
        coalesce(sum(fare_usd::DECIMAL(18, 4)), 0) AS revenue,
        count(DISTINCT scooter_id) AS active_scooters,
        count(*) AS total_rides
    FROM rides
    WHERE ride_date BETWEEN '2025-02-14' AND '2025-03-16'
    GROUP BY ALL
)
SELECT
    market_id,
    country_code,
    city,
    round_even((revenue / active_scooters / 31)::DECIMAL(38, 11), 4)::DOUBLE AS revenue_per_scooter_per_day,
    active_scooters,
    total_rides,
    round_even(revenue, 2)::DOUBLE AS total_revenue_usd
FROM earned JOIN dim_market USING (market_id)
