-- Every ride with its scooter's last battery reading of the six hours before it.
WITH starts AS (
    SELECT DISTINCT ride_id, scooter_id, started_at FROM rides
), readings AS (
    SELECT scooter_id, snapshot_at, min(battery_pct) AS battery_pct
    FROM scooter_status
    WHERE battery_pct IS NOT NULL
    GROUP BY ALL
), matched AS (
    SELECT starts.*, snapshot_at, battery_pct, epoch(started_at) - epoch(snapshot_at) <= 6 * 3600 AS fresh
    FROM starts ASOF LEFT JOIN readings ON starts.scooter_id = readings.scooter_id AND started_at >= snapshot_at
)
SELECT
    ride_id,
    scooter_id,
    started_at,
    CASE WHEN fresh THEN snapshot_at END AS snapshot_at,
    CASE WHEN fresh THEN battery_pct END AS battery_pct
FROM matched
