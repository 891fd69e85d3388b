"""Business rules that must be consistent across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_idle() -> Column:
    """Return whether a snapshot shows an idle scooter. The status must match ``available`` exactly."""
    return F.col("status") == "available"


def has_position() -> Column:
    """Return whether a snapshot has coordinates. Trackers without a GPS fix report (0, 0)."""
    lat, lon = F.col("lat"), F.col("lon")
    return lat.isNotNull() & lon.isNotNull() & ((lat != 0) | (lon != 0))


def is_missing_fare() -> Column:
    """Return whether a ride has a null or zero USD fare. Negative fares are refunds and are valid."""
    return F.col("fare_usd").isNull() | (F.col("fare_usd") == 0)


def pseudonymize_id(id_column: str, prefix: str) -> Column:
    """Return the first 16 hex digits of the SHA-256 of ``<prefix>-<id>``, or null for a null ID.

    The hash is unsalted so it works as a stable join key across tables and runs. It only hides IDs
    from casual inspection; it is not anonymization.
    """
    return F.substring(
        F.sha2(F.concat(F.lit(f"{prefix}-"), F.col(id_column)), 256), 1, 16
    )
