-- The 100 start zones of a country that have earned most since New Year.
SELECT
    zone_name,
    zone_type,
    count(*) AS rides,
    round_even(coalesce(sum(fare_usd::DECIMAL(18, 4)), 0), 2)::DOUBLE AS revenue_usd,
    round_even(avg(fare_usd::DECIMAL(18, 4))::DECIMAL(38, 11), 4)::DOUBLE AS avg_fare_usd
FROM rides JOIN dim_market USING (market_id) JOIN dim_zone ON zone_id = start_zone_id
WHERE country_code = 'XA' AND ride_date BETWEEN '2025-01-01' AND '2025-03-16'
GROUP BY ALL
ORDER BY revenue_usd DESC, zone_name, zone_type
LIMIT 100
