-- Weekly rides, revenue, riders and scooters by market, by country and in all.
SELECT
    week_start,
    CASE grouping(country_code, market_id) WHEN 0 THEN 'market' WHEN 1 THEN 'country' ELSE 'all' END AS scope,
    country_code,
    market_id,
    count(*) AS rides,
    coalesce(sum(fare_usd::DECIMAL(18, 4)), 0)::DOUBLE AS revenue_usd,
    count(DISTINCT user_id) AS riders,
    count(DISTINCT scooter_id) AS scooters
FROM (SELECT *, date_trunc('week', ride_date)::DATE AS week_start FROM rides JOIN dim_market USING (market_id))
GROUP BY week_start, ROLLUP (country_code, market_id)
