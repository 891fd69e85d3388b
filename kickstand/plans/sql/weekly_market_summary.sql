-- Each city's totals and daily means over the eight dates of a weekly report.
WITH market_days AS (
    SELECT
        market_id,
        ride_date,
        count(*) AS ridden,
        coalesce(sum(fare_usd::DECIMAL(18, 4)), 0) AS revenue,
        count(DISTINCT user_id) AS riders,
        avg(duration_sec) / 60 AS minutes
    FROM rides
    WHERE ride_date BETWEEN '2025-03-09' AND '2025-03-16'
    GROUP BY ALL
), repair_days AS (
    SELECT market_id, event_date AS ride_date, count(*) AS repairs FROM maintenance GROUP BY ALL
)
SELECT
    country_code,
    city,
    sum(ridden)::BIGINT AS total_rides,
    round_even(sum(revenue), 2)::DOUBLE AS revenue_usd,
    round_even(avg(riders)::DECIMAL(38, 9), 0)::DOUBLE AS avg_dau,
    round_even(avg(minutes)::DECIMAL(38, 11), 2)::DOUBLE AS avg_duration_min,
    coalesce(sum(repairs), 0)::BIGINT AS maintenance_events
FROM market_days LEFT JOIN repair_days USING (market_id, ride_date) JOIN dim_market USING (market_id)
GROUP BY ALL
