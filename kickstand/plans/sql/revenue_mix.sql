-- Every market's weekly revenue change by ride volume, ticket size and zone mix.
WITH zone_weeks AS (
    SELECT
        market_id,
        start_zone_id,
        date_trunc('week', ride_date)::DATE AS week_start,
        count(*) AS ridden,
        coalesce(sum(fare_usd::DECIMAL(18, 4)), 0) AS revenue
    FROM rides SEMI JOIN dim_market USING (market_id)
    GROUP BY ALL
), weeks_before AS (
    SELECT market_id, week_start + 7 AS week_start, sum(ridden) AS old_rides, sum(revenue) AS old_revenue
    FROM zone_weeks
    GROUP BY ALL
), effects AS (
    SELECT
        now.market_id,
        now.week_start,
        (sum(now.revenue) - old_revenue)::DOUBLE AS delta,
        (sum(now.ridden) - old_rides) * (old_revenue / old_rides) AS volume,
        sum(now.revenue - now.ridden * coalesce(was.revenue / was.ridden, old_revenue / old_rides)) AS ticket
    FROM zone_weeks now
    JOIN weeks_before USING (market_id, week_start)
    LEFT JOIN zone_weeks was
        ON was.market_id = now.market_id
        AND was.start_zone_id IS NOT DISTINCT FROM now.start_zone_id
        AND was.week_start = now.week_start - 7
    GROUP BY now.market_id, now.week_start, old_rides, old_revenue
)
SELECT
    market_id,
    week_start,
    delta AS revenue_delta,
    if(abs(volume) <= 1e-9, 0, volume) AS volume_effect_usd,
    if(abs(ticket) <= 1e-9, 0, ticket) AS ticket_effect_usd,
    if(abs(delta - volume - ticket) <= 1e-9, 0, delta - volume - ticket) AS mix_effect_usd
FROM effects
