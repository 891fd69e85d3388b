-- Each zone's part in every day on which its market's revenue fell far below the trailing two weeks.
WITH fares AS (
    SELECT market_id, ride_date, start_zone_id, coalesce(fare_usd::DECIMAL(18, 4), 0) AS fare
    FROM rides SEMI JOIN dim_market USING (market_id)
), drops AS (
    SELECT
        market_id,
        ride_date AS anomaly_date,
        count(*) OVER fortnight AS days,
        avg(sum(fare)) OVER fortnight - sum(fare) AS fall
    FROM fares
    GROUP BY market_id, ride_date
    WINDOW fortnight AS (PARTITION BY market_id ORDER BY ride_date RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING)
    QUALIFY fall / nullif(stddev_pop(sum(fare)) OVER fortnight, 0) >= 2 - 1e-9
), zones AS (
    SELECT
        anomaly_date,
        market_id,
        start_zone_id AS zone_id,
        coalesce(sum(fare) FILTER (ride_date = anomaly_date), 0)::DOUBLE AS revenue_usd,
        coalesce(sum(fare) FILTER (ride_date < anomaly_date), 0) / days AS baseline_usd,
        fall
    FROM drops JOIN fares USING (market_id)
    WHERE anomaly_date - ride_date BETWEEN 0 AND 14
    GROUP BY anomaly_date, market_id, start_zone_id, days, fall
)
SELECT * EXCLUDE (fall), baseline_usd - revenue_usd AS shortfall_usd, shortfall_usd / fall AS share_of_drop
FROM zones
