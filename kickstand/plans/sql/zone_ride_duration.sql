-- The 30 start zones of a country with the shortest rides.
SELECT
    zone_name,
    zone_type,
    count(*) AS ride_count,
    round_even((avg(duration_sec) / 60)::DECIMAL(38, 11), 2)::DOUBLE AS avg_duration_min,
    round_even(avg(distance_m)::DECIMAL(38, 11), 0)::DOUBLE AS avg_distance_m
FROM rides JOIN dim_market USING (market_id) JOIN dim_zone ON zone_id = start_zone_id
WHERE country_code = 'XA' AND ride_date BETWEEN '2025-02-14' AND '2025-03-16'
GROUP BY ALL
ORDER BY avg_duration_min NULLS LAST, zone_name, zone_type
LIMIT 30
