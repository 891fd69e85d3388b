-- The rides that started within the latest version of a repair of their scooter.
WITH repairs AS (
    FROM maintenance
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY delivered_on DESC, scooter_id DESC, market_id DESC, zone_id DESC NULLS LAST, started_at DESC,
            ended_at DESC NULLS LAST, downtime_hours DESC NULLS LAST, issue_type DESC NULLS LAST
    ) = 1
)
SELECT DISTINCT
    event_id,
    ride_id,
    rides.started_at AS ride_started_at,
    scooter_id,
    issue_type,
    repairs.started_at AS repair_started_at,
    repairs.ended_at IS NULL AS repair_open
FROM repairs JOIN rides USING (scooter_id)
WHERE rides.started_at >= repairs.started_at AND coalesce(rides.started_at < repairs.ended_at, true)
