-- The market-days on which rides have a null or zero fare.
SELECT
    market_id,
    ride_date,
    count(*) AS rides,
    count(*) - count(fare_usd) AS null_fares,
    count(*) FILTER (fare_usd = 0) AS zero_fares,
    avg((coalesce(fare_usd, 0) = 0)::INT) AS invalid_share
FROM rides
GROUP BY ALL
HAVING invalid_share > 0
