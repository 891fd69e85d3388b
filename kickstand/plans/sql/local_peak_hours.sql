-- Rides and revenue by weekday and hour on each market's own clock.
WITH hours AS (
    SELECT
        market_id,
        isodow(timezone(dim_market.timezone, started_at))::INT AS local_weekday,
        hour(timezone(dim_market.timezone, started_at))::INT AS local_hour,
        count(*) AS ride_count,
        coalesce(sum(fare_usd::DECIMAL(18, 4)), 0)::DOUBLE AS revenue_usd
    FROM rides JOIN dim_market USING (market_id)
    GROUP BY ALL
)
SELECT *, ride_count / sum(ride_count) OVER (PARTITION BY market_id) AS share_of_rides FROM hours
