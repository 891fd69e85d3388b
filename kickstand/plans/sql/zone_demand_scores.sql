-- Every zone's daily ride count against its counts on the 14 dates before.
WITH series AS (
    SELECT market_id, start_zone_id AS zone_id, ride_date AS score_date, count(*) AS metric_value
    FROM rides
    GROUP BY ALL
), baselines AS (
    SELECT
        scored.*,
        count(*) AS baseline_days,
        avg(earlier.metric_value) AS baseline_mean,
        stddev_pop(earlier.metric_value) AS baseline_std
    FROM series scored
    JOIN series earlier
        ON earlier.market_id = scored.market_id
        AND earlier.zone_id IS NOT DISTINCT FROM scored.zone_id
        AND scored.score_date - earlier.score_date BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT *, coalesce((metric_value - baseline_mean) / nullif(baseline_std, 0), 0) AS z_score FROM baselines
