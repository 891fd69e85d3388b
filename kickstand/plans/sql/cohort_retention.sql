-- The riders of each home market and first-ride week who rode in each later week.
WITH placed AS (
    SELECT
        user_id,
        dim_user.market_id,
        fare_usd,
        date_trunc('week', ride_date)::DATE AS week,
        date_trunc('week', min(ride_date) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM rides JOIN dim_user USING (user_id)
), cohorts AS (
    SELECT market_id, cohort_week, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT
    market_id,
    cohort_week,
    ((week - cohort_week) // 7)::INT AS week_no,
    cohort_size,
    count(DISTINCT user_id) AS active_riders,
    count(DISTINCT user_id) / cohort_size AS retention,
    coalesce(sum(fare_usd::DECIMAL(18, 4)), 0)::DOUBLE AS revenue_usd
FROM placed JOIN cohorts USING (market_id, cohort_week)
GROUP BY market_id, cohort_week, week, cohort_size
