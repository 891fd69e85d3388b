-- The available scooters within 500 m of each zone centre per day, beside the zone's rides.
WITH supply AS (
    SELECT dim_zone.zone_id, snapshot_date, count(DISTINCT scooter_id) AS nearby_scooters
    FROM scooter_status JOIN dim_zone ON lat BETWEEN center_lat - 0.005 AND center_lat + 0.005
    WHERE status = 'available' AND NOT (lat = 0 AND lon = 0)
        AND sin(radians(lat - center_lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(center_lat)) * sin(radians(lon - center_lon) / 2) ** 2
            <= sin(500 / 6371000 / 2) ** 2
    GROUP BY ALL
), demand AS (
    SELECT start_zone_id AS zone_id, ride_date AS snapshot_date, count(*) AS started FROM rides GROUP BY ALL
)
SELECT
    supply.*,
    coalesce(started, 0) AS daily_rides,
    daily_rides / nearby_scooters AS rides_per_nearby_scooter
FROM supply LEFT JOIN demand USING (zone_id, snapshot_date)
