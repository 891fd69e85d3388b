-- The riders of each city and day.
SELECT country_code, city, ride_date AS activity_date, count(DISTINCT user_id) AS daily_active_users
FROM rides JOIN dim_market USING (market_id)
WHERE ride_date BETWEEN '2025-02-14' AND '2025-03-16'
GROUP BY ALL
