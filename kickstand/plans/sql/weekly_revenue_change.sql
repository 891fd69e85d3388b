-- Each market's revenue in one week against the week before.
WITH weeks AS (
    SELECT
        market_id,
        sum(fare) FILTER (ride_date BETWEEN '2025-03-10' AND '2025-03-16') AS this_week,
        sum(fare) FILTER (ride_date BETWEEN '2025-03-03' AND '2025-03-09') AS last_week
    FROM (SELECT *, coalesce(fare_usd::DECIMAL(18, 4), 0) AS fare FROM rides)
    GROUP BY ALL
)
SELECT
    market_id,
    country_code,
    city,
    round_even(this_week, 2)::DOUBLE AS current_week_revenue,
    round_even(last_week, 2)::DOUBLE AS prev_week_revenue,
    round_even((100 * (this_week - last_week) / greatest(last_week, 0.01))::DECIMAL(38, 11), 2)::DOUBLE
        AS wow_pct
FROM weeks JOIN dim_market USING (market_id)
WHERE this_week IS NOT NULL AND last_week IS NOT NULL
