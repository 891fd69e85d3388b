-- Each city's average day, over the days with rides since 30 days ago.
WITH market_days AS (
    SELECT
        market_id,
        count(*) AS ridden,
        coalesce(sum(fare_usd::DECIMAL(18, 4)), 0) AS revenue,
        count(DISTINCT user_id) AS riders
    FROM rides
    WHERE ride_date >= '2025-02-14'
    GROUP BY market_id, ride_date
)
SELECT
    country_code,
    city,
    round_even(avg(ridden)::DECIMAL(38, 9), 0)::DOUBLE AS avg_daily_rides,
    round_even(avg(revenue)::DECIMAL(38, 9), 2)::DOUBLE AS avg_daily_revenue_usd,
    round_even(avg(riders)::DECIMAL(38, 9), 0)::DOUBLE AS avg_dau
FROM market_days JOIN dim_market USING (market_id)
GROUP BY ALL
