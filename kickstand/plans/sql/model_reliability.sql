-- Scooter models by repairs per distance and by the median time between repairs.
WITH pauses AS (
    SELECT
        scooter_id,
        started_at,
        (epoch(started_at) - lag(epoch(started_at)) OVER (PARTITION BY scooter_id ORDER BY started_at)) / 3600
            AS hours
    FROM (SELECT DISTINCT scooter_id, started_at FROM maintenance)
), facts AS (
    FROM pauses UNION ALL BY NAME SELECT scooter_id, distance_m FROM rides
)
SELECT
    model,
    count(DISTINCT scooter_id) AS scooters,
    coalesce(sum(distance_m), 0) / 1000 AS distance_km,
    count(started_at) AS repairs,
    CASE WHEN distance_km > 0 THEN 1000 * repairs / distance_km END AS repairs_per_1000_km,
    median(hours) AS median_hours_between
FROM dim_scooter LEFT JOIN facts USING (scooter_id)
GROUP BY model
