-- Each city's daily rides, revenue and unweighted mean zone utilization.
WITH zone_days AS (
    SELECT
        ride_date,
        market_id,
        count(*) AS ridden,
        count(DISTINCT scooter_id) AS scooters,
        coalesce(sum(fare_usd::DECIMAL(18, 4)), 0) AS revenue
    FROM rides
    WHERE ride_date BETWEEN '2025-02-14' AND '2025-03-16'
    GROUP BY ride_date, market_id, start_zone_id
)
SELECT
    country_code,
    city,
    ride_date AS kpi_date,
    sum(ridden)::BIGINT AS rides,
    round_even(avg(ridden / scooters)::DECIMAL(38, 11), 4)::DOUBLE AS avg_utilization_rate,
    round_even(sum(revenue), 2)::DOUBLE AS revenue_usd
FROM zone_days JOIN dim_market USING (market_id)
GROUP BY ALL
