-- The days on which a market's revenue fell far below its trailing two weeks.
WITH series (anomaly_date, market_id, zone_id, anomaly_type, metric_name, direction, metric_value) AS (
    SELECT ride_date, market_id, NULL::BIGINT, 'revenue_drop', 'total_revenue_usd', -1,
        coalesce(sum(fare_usd::DECIMAL(18, 4)), 0)::DOUBLE
    FROM rides
    GROUP BY ALL
), scored AS (
    SELECT
        *,
        avg(metric_value) OVER fortnight AS baseline_value,
        CASE WHEN min(metric_value) OVER fortnight < max(metric_value) OVER fortnight THEN
            (metric_value - baseline_value) / stddev_pop(metric_value) OVER fortnight
        END AS z
    FROM series
    WINDOW fortnight AS (
        PARTITION BY anomaly_type, market_id, zone_id
        ORDER BY anomaly_date RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING
    )
)
SELECT
    anomaly_date, scored.market_id, zone_id, anomaly_type, metric_name, metric_value, baseline_value,
    round_even(z::DECIMAL(38, 11), 3)::DOUBLE AS z_score,
    if(abs(z) >= 3 - 1e-9, 'high', 'medium') AS severity,
    printf('%s: revenue below baseline (z=%.2f)', city, round_even(z::DECIMAL(38, 11), 2)::DOUBLE) AS details
FROM scored JOIN dim_market USING (market_id)
WHERE z * direction >= 2 - 1e-9
