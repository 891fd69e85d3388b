-- The lapsed returning riders of each home market, most valuable first.
WITH lapsed AS (
    SELECT
        user_id,
        max(ride_date) AS last_ride,
        count(*) AS ridden,
        coalesce(sum(fare_usd::DECIMAL(18, 4)), 0) AS revenue
    FROM rides
    GROUP BY ALL
    HAVING DATE '2025-03-16' - last_ride >= 14
), habits AS (
    SELECT user_id, start_zone_id AS usual_zone_id
    FROM rides
    WHERE start_zone_id IS NOT NULL
    GROUP BY user_id, start_zone_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, start_zone_id) = 1
)
SELECT
    user_id,
    market_id,
    row_number() OVER (PARTITION BY market_id ORDER BY revenue DESC, user_id) AS priority,
    last_ride AS last_ride_date,
    ridden AS rides,
    revenue::DOUBLE AS revenue_usd,
    usual_zone_id
FROM lapsed JOIN dim_user USING (user_id) LEFT JOIN habits USING (user_id)
WHERE segment = 'returning'
