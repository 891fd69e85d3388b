-- The 20 riders who spent most in one city.
SELECT
    user_id,
    segment,
    count(*) AS rides,
    round_even(coalesce(sum(fare_usd::DECIMAL(18, 4)), 0), 2)::DOUBLE AS revenue_usd
FROM rides JOIN dim_market USING (market_id) LEFT JOIN dim_user USING (user_id)
WHERE city = 'Irvelo d''Oss' AND user_id IS NOT NULL AND ride_date BETWEEN '2025-02-14' AND '2025-03-16'
GROUP BY ALL
ORDER BY revenue_usd DESC, user_id
LIMIT 20
