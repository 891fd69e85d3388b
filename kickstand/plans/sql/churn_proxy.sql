-- A country's riders who have not ridden in a market for 14 days, by segment.
WITH absences AS (
    SELECT user_id, DATE '2025-03-16' - max(ride_date) AS days FROM rides GROUP BY user_id, market_id
), lapsed AS (
    SELECT segment, days
    FROM absences JOIN dim_user USING (user_id) JOIN dim_market USING (market_id)
    WHERE country_code = 'XA' AND days >= 14
)
SELECT
    segment,
    count(*) AS user_count,
    round_even((100 * count(*) / (SELECT count(*) FROM lapsed))::DECIMAL(38, 11), 2)::DOUBLE AS pct_of_base,
    round_even(avg(days)::DECIMAL(38, 11), 1)::DOUBLE AS avg_days_since_last_ride
FROM lapsed
GROUP BY segment
