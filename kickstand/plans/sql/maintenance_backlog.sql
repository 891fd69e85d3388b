-- Each market's repairs opened, closed and still open per UTC day, and the hours they took.
WITH repairs AS (
    SELECT market_id, epoch(started_at) AS opens, coalesce(epoch(ended_at), 'infinity') AS closes
    FROM maintenance
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY delivered_on DESC, scooter_id DESC, market_id DESC, zone_id DESC NULLS LAST, started_at DESC,
            ended_at DESC NULLS LAST
    ) = 1
), days AS (
    SELECT market_id, day::DATE AS backlog_date, epoch(day) AS dawn, epoch(day) + 86400 AS dusk
    FROM (
        SELECT market_id, unnest(generate_series(DATE '2024-12-23', DATE '2025-03-16', INTERVAL 1 DAY)) AS day
        FROM dim_market
    )
)
SELECT
    market_id,
    backlog_date,
    count(*) FILTER (opens >= dawn AND opens < dusk) AS opened,
    count(*) FILTER (closes >= dawn AND closes < dusk) AS closed,
    count(*) FILTER (opens < dusk AND closes >= dusk) AS backlog,
    coalesce(sum(least(closes, dusk) - greatest(opens, dawn)) FILTER (opens < dusk AND closes > dawn), 0) / 3600
        AS lost_hours
FROM days LEFT JOIN (FROM repairs WHERE closes >= opens) USING (market_id)
GROUP BY ALL
