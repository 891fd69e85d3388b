-- The days on which a zone's idle share rose far above its trailing two weeks.
WITH series (anomaly_date, market_id, zone_id, anomaly_type, metric_name, direction, metric_value) AS (
    SELECT snapshot_date, market_id, zone_id, 'idle_fleet', 'idle_hours_pct', 1,
        count(*) FILTER (status = 'available') / count(*)
    FROM scooter_status SEMI JOIN dim_zone USING (zone_id)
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
    printf('%s / %s: idle share up %.1f percentage points', city, zone_name,
        round_even((100 * (metric_value - baseline_value))::DECIMAL(38, 11), 1)::DOUBLE) AS details
FROM scored JOIN dim_market USING (market_id) LEFT JOIN dim_zone USING (zone_id)
WHERE z * direction >= 2 - 1e-9
