-- The riders of each market over the trailing 1, 7 and 30 dates.
WITH visits AS (
    SELECT DISTINCT market_id, ride_date, user_id FROM rides WHERE user_id IS NOT NULL
), counted AS (
    SELECT
        market_id,
        activity_date,
        count(DISTINCT user_id) FILTER (activity_date = ride_date) AS riders_1d,
        count(DISTINCT user_id) FILTER (activity_date - ride_date < 7) AS riders_7d,
        count(DISTINCT user_id) AS riders_30d
    FROM (SELECT DISTINCT market_id, ride_date AS activity_date FROM visits) JOIN visits USING (market_id)
    WHERE activity_date - ride_date BETWEEN 0 AND 29
    GROUP BY ALL
)
SELECT *, riders_1d / riders_30d AS stickiness FROM counted
