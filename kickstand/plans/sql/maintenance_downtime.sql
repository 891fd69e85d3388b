-- A country's repairs and downtime by city and issue type.
SELECT
    city,
    issue_type,
    count(*) AS maintenance_events,
    round_even(coalesce(sum(downtime_hours::DECIMAL(18, 4)), 0), 2)::DOUBLE AS total_downtime_hours,
    round_even(avg(downtime_hours::DECIMAL(18, 4))::DECIMAL(38, 11), 2)::DOUBLE AS avg_downtime_hours
FROM maintenance JOIN dim_market USING (market_id)
WHERE country_code = 'XA' AND event_date BETWEEN '2025-02-14' AND '2025-03-16'
GROUP BY ALL
