-- The runs of days on which a market had snapshots but no rides.
WITH earned AS (
    SELECT market_id, ride_date AS day, coalesce(sum(fare_usd::DECIMAL(18, 4)), 0) AS revenue
    FROM rides
    GROUP BY ALL
), silent AS (
    SELECT market_id, snapshot_date AS day FROM scooter_status EXCEPT SELECT market_id, day FROM earned
), outages AS (
    SELECT market_id, min(day) AS first_date, max(day) AS last_date, count(*)::INT AS outage_days
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY market_id ORDER BY day))::INT AS run FROM silent)
    GROUP BY market_id, run
)
SELECT
    market_id, city, first_date, last_date, outage_days,
    outage_days * (
        SELECT avg(revenue)
        FROM earned
        WHERE earned.market_id = outages.market_id AND first_date - day BETWEEN 1 AND 14
    ) AS lost_revenue_usd
FROM outages JOIN dim_market USING (market_id)
