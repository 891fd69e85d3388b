-- Each market's weekly billed fares against the list tariff.
WITH priced AS (
    SELECT
        *,
        round_even((base_fare_local + per_minute_local * duration_sec / 60)::DECIMAL(24, 7), 2) AS price,
        coalesce(fare_local::DECIMAL(18, 2), 0) AS billed
    FROM rides JOIN dim_market USING (market_id) JOIN usd_rates USING (market_id)
    WHERE duration_sec IS NOT NULL
)
SELECT
    market_id,
    date_trunc('week', ride_date)::DATE AS week_start,
    count(*) AS rides,
    sum(price)::DOUBLE AS list_local,
    sum(billed)::DOUBLE AS billed_local,
    count(*) FILTER (billed < price) AS underbilled_rides,
    sum(greatest(price - billed, 0))::DOUBLE * any_value(usd_rate) AS shortfall_usd
FROM priced
GROUP BY ALL
