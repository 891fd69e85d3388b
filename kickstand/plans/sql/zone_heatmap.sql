-- A country's 30 top zones by revenue over the eight dates of a weekly report.
WITH zone_days AS (
    SELECT
        start_zone_id AS zone_id,
        count(*) AS ridden,
        count(DISTINCT scooter_id) AS scooters,
        coalesce(sum(fare_usd::DECIMAL(18, 4)), 0) AS revenue
    FROM rides JOIN dim_market USING (market_id)
    WHERE country_code = 'XA' AND ride_date BETWEEN '2025-03-09' AND '2025-03-16'
    GROUP BY ride_date, market_id, start_zone_id
)
SELECT
    zone_name,
    zone_type,
    sum(ridden)::BIGINT AS rides,
    round_even(sum(revenue), 2)::DOUBLE AS revenue_usd,
    round_even(avg(ridden / scooters)::DECIMAL(38, 11), 4)::DOUBLE AS utilization
FROM zone_days JOIN dim_zone USING (zone_id)
GROUP BY ALL
ORDER BY revenue_usd DESC, zone_name, zone_type
LIMIT 30
