-- The stretches of a day or more in which a scooter reported nothing but 'available'.
WITH readings AS (
    SELECT scooter_id, snapshot_at, epoch(snapshot_at) AS second, bool_and(status = 'available') AS idle
    FROM scooter_status
    GROUP BY ALL
), breaks AS (
    SELECT *, NOT idle OR second - lag(second) OVER (PARTITION BY scooter_id ORDER BY second) > 7 * 3600 AS cut
    FROM readings
), runs AS (
    SELECT *, count(*) FILTER (cut) OVER (PARTITION BY scooter_id ORDER BY second) AS run FROM breaks
)
SELECT
    scooter_id,
    min(snapshot_at) AS spell_start,
    max(snapshot_at) AS spell_end,
    count(*) AS readings,
    (max(second) - min(second)) / 3600 AS idle_hours
FROM runs
WHERE idle
GROUP BY scooter_id, run
HAVING idle_hours >= 24
