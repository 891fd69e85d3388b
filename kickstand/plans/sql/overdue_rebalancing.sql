-- The runs of days on which a zone stayed urgent for over one day, or medium for over three.
WITH demand AS (
    SELECT ride_date AS day, market_id, start_zone_id AS zone_id, count(*) AS started
    FROM rides
    WHERE start_zone_id IS NOT NULL
    GROUP BY ALL
), peaks AS (
    SELECT day, market_id, max(started) AS peak FROM demand GROUP BY ALL
), supply AS (
    SELECT snapshot_date AS day, market_id, zone_id, count(*) AS seen, avg((status = 'available')::INT) AS idle
    FROM scooter_status SEMI JOIN dim_market USING (market_id)
    GROUP BY ALL
), calls AS (
    SELECT
        day,
        market_id,
        zone_id,
        idle * greatest(peak - coalesce(started, 0), 0.1) / sqrt(seen + 1) AS score,
        if(round(score, 9) > 0.5, 'urgent', 'medium') AS action
    FROM supply LEFT JOIN demand USING (day, market_id, zone_id) LEFT JOIN peaks USING (day, market_id)
    WHERE round(score, 9) > 0.2
), runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY market_id, zone_id, action ORDER BY day))::INT AS run
    FROM calls
)
SELECT
    runs.market_id,
    zone_id,
    zone_name,
    action,
    min(day) AS first_date,
    max(day) AS last_date,
    count(*) - if(action = 'urgent', 1, 3) AS days_overdue,
    max(score) AS peak_score
FROM runs JOIN dim_zone USING (zone_id)
GROUP BY runs.market_id, zone_id, zone_name, action, run
HAVING days_overdue > 0
