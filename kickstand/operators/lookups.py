"""Joins to the market and zone dimensions. Rows with a null or unmatched join key are dropped.

``market_id`` has low cardinality, so avoid shuffling fact tables by it wherever possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.session import broadcast_if_small

CITY_COLUMNS = ("country_code", "city")
ZONE_LABEL_COLUMNS = ("zone_name", "zone_type")
ZONE_CENTRE_COLUMNS = ("center_lat", "center_lon")


def get_markets_in_countries(markets: DataFrame, *country_codes: str) -> DataFrame:
    """Return the markets in the given countries."""
    return markets.filter(F.col("country_code").isin(list(country_codes)))


def filter_by_country(
    df: DataFrame, markets: DataFrame, country_code: str
) -> DataFrame:
    """Keep rows whose ``market_id`` belongs to the given country."""
    return filter_by_markets(df, get_markets_in_countries(markets, country_code))


def filter_by_markets(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Keep rows whose ``market_id`` is present in ``markets``."""
    return df.join(
        broadcast_if_small(markets.select("market_id")), "market_id", "left_semi"
    )


def with_market(df: DataFrame, markets: DataFrame, *columns: str) -> DataFrame:
    """Add the given columns from the market dimension."""
    return df.join(
        broadcast_if_small(markets.select("market_id", *columns)), "market_id"
    )


def with_city(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Add the country code and city from the market dimension."""
    return with_market(df, markets, *CITY_COLUMNS)


def with_zone(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the zone name, type and centre coordinates. Zone ids are unique across markets."""
    return df.join(
        broadcast_if_small(
            zones.select("zone_id", *ZONE_LABEL_COLUMNS, *ZONE_CENTRE_COLUMNS)
        ),
        "zone_id",
    )


def get_first_market_per_country(markets: DataFrame) -> DataFrame:
    """Return the market with the lowest id in each country, for lists that show one market per country."""
    return markets.groupBy("country_code").agg(
        F.min("market_id").alias("market_id"),
        F.min_by("city", "market_id").alias("city"),
    )
