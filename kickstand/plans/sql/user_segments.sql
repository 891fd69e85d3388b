-- The riders, rides and revenue in a country by rider segment.
SELECT
    segment,
    count(DISTINCT user_id) AS riders,
    count(*) AS rides,
    round_even(coalesce(sum(fare_usd::DECIMAL(18, 4)), 0), 2)::DOUBLE AS revenue_usd,
    round_even((avg(duration_sec) / 60)::DECIMAL(38, 11), 2)::DOUBLE AS avg_duration_min
FROM rides JOIN dim_market USING (market_id) JOIN dim_user USING (user_id)
WHERE country_code = 'XA' AND ride_date BETWEEN '2025-02-14' AND '2025-03-16'
GROUP BY ALL
