-- Every ride with its rider's hashed key and segment.
SELECT ride_id, left(sha256('user-' || user_id), 16) AS user_key, ride_date, segment
FROM rides LEFT JOIN dim_user USING (user_id)
