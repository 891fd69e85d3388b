-- Every ride's price at its market's list tariff.
WITH priced AS (
    SELECT
        *,
        round_even((base_fare_local + per_minute_local * duration_sec / 60)::DECIMAL(24, 7), 2) AS price
    FROM rides LEFT JOIN dim_market USING (market_id) LEFT JOIN usd_rates USING (market_id)
)
SELECT
    ride_id,
    market_id,
    duration_sec,
    price::DOUBLE AS list_fare_local,
    round_even(price * usd_rate::DECIMAL(14, 10), 4)::DOUBLE AS list_fare_usd
FROM priced
