-- A country's weekly revenue change, split into a volume effect and a price effect.
WITH fares AS (
    SELECT ride_date >= '2025-03-10' AS is_current, coalesce(fare_usd::DECIMAL(18, 4), 0) AS fare
    FROM rides JOIN dim_market USING (market_id)
    WHERE country_code = 'XA' AND ride_date BETWEEN '2025-03-03' AND '2025-03-16'
), weeks AS (
    SELECT
        sum(fare) FILTER (is_current) AS new_total,
        sum(fare) FILTER (NOT is_current) AS old_total,
        count(*) FILTER (is_current) AS current_rides,
        count(*) FILTER (NOT is_current) AS prev_rides
    FROM fares
)
SELECT
    DATE '2025-03-10' AS current_week,
    round_even(new_total, 2)::DOUBLE AS current_revenue,
    round_even(old_total, 2)::DOUBLE AS prev_revenue,
    round_even(new_total - old_total, 2)::DOUBLE AS revenue_delta,
    round_even(((current_rides - prev_rides) * (old_total / prev_rides))::DECIMAL(38, 9), 2)::DOUBLE
        AS volume_effect_usd,
    round_even((new_total - current_rides * (old_total / prev_rides))::DECIMAL(38, 9), 2)::DOUBLE
        AS price_effect_usd,
    current_rides,
    prev_rides
FROM weeks
WHERE current_rides > 0 AND prev_rides > 0
