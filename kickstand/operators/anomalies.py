"""Detect days on which a metric deviates from its trailing baseline.

Days without rows are treated as missing, not zero, so a total outage raises no anomaly; use
``market_outages`` to detect those. Changes from a zero-variance baseline are not flagged either.

The detectors read daily aggregates, so each window has one row per day. The same query plan scores
a single day or the full history: pass the days to score together with their ``lookback`` period.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.exact import round_half_even, total
from kickstand.operators.lookups import filter_by_markets, with_city, with_zone
from kickstand.sources.scratch import checkpoint_rows

REVENUE_DROP = "revenue_drop"
RIDE_VOLUME_DROP = "ride_volume_drop"
IDLE_FLEET = "idle_fleet"
MAINTENANCE_SPIKE = "maintenance_spike"
ALL_TYPES = (REVENUE_DROP, RIDE_VOLUME_DROP, IDLE_FLEET, MAINTENANCE_SPIKE)

DROP_METRICS = {REVENUE_DROP: "total_revenue_usd", RIDE_VOLUME_DROP: "total_rides"}

# Counts often have z-scores of exactly 2 or 3; floating-point error must not change their classification.
THRESHOLD_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Sensitivity:
    """Baseline length in days, and z-score thresholds for anomalies and high-severity anomalies."""

    lookback: int = 14
    threshold: float = 2.0
    high: float = 3.0

    def __post_init__(self) -> None:
        if self.lookback < 1 or not 0 < self.threshold <= self.high:
            raise ValueError(
                "Detection needs a lookback of a day or more, and 0 < threshold <= high"
            )


DEFAULT_SENSITIVITY = Sensitivity()


def with_baseline(
    series: DataFrame,
    keys: Sequence[str],
    date_column: str,
    lookback: int = DEFAULT_SENSITIVITY.lookback,
) -> DataFrame:
    """Score each ``metric_value`` against the preceding ``lookback`` calendar days of its series.

    Adds ``baseline_days``, ``baseline_mean``, the population ``baseline_std`` and ``z_score``,
    which is 0 for a zero-variance baseline. Rows without a baseline are dropped.
    """
    baseline_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_column))
        .rangeBetween(-lookback, -1)
    )
    value = F.col("metric_value")
    stddev = F.col("baseline_std")
    z_score = F.when(stddev > 0, (value - F.col("baseline_mean")) / stddev).otherwise(
        0.0
    )
    return (
        series.withColumns(
            {
                "baseline_days": F.count(value).over(baseline_window),
                "baseline_mean": F.avg(value).over(baseline_window),
                "baseline_std": F.stddev_pop(value).over(baseline_window),
            }
        )
        .filter(F.col("baseline_days") > 0)
        .withColumn("z_score", z_score)
    )


def score_zone_demand(
    zone_kpi: DataFrame, lookback: int = DEFAULT_SENSITIVITY.lookback
) -> DataFrame:
    """Return each zone's daily ride count with its baseline and z-score, including non-anomalous days."""
    series = zone_kpi.select(
        "market_id",
        "zone_id",
        F.col("kpi_date").alias("score_date"),
        F.col("ride_count").alias("metric_value"),
    )
    return with_baseline(series, ["market_id", "zone_id"], "score_date", lookback)


def detect_market_drops(
    market_summary: DataFrame,
    markets: DataFrame,
    anomaly_types: Sequence[str] = tuple(DROP_METRICS),
    sensitivity: Sensitivity = DEFAULT_SENSITIVITY,
) -> DataFrame:
    """Detect days on which a market's revenue or ride count fell far below its baseline."""
    metrics = F.array(
        *(
            F.struct(*_metric_columns(kind, DROP_METRICS[kind]))
            for kind in anomaly_types
        )
    )
    series = market_summary.select(
        F.col("summary_date").alias("anomaly_date"), "market_id", F.inline(metrics)
    )
    outliers = with_city(
        _detect_outliers(series, ["market_id", "anomaly_type"], -1, sensitivity),
        markets,
    )
    label = F.when(F.col("anomaly_type") == REVENUE_DROP, "revenue").otherwise("rides")
    return _to_anomaly_log(
        outliers,
        "%s: %s below baseline (z=%.2f)",
        "city",
        label,
        round_half_even("z_score", 2),
    )


def revenue_drop_causes(
    zone_kpi: DataFrame,
    markets: DataFrame,
    sensitivity: Sensitivity = DEFAULT_SENSITIVITY,
) -> DataFrame:
    """Attribute each market revenue drop to the market's start zones.

    A zone's baseline is its mean over the market's baseline days, counting days without rides as
    0, so zone shortfalls sum to the market's. Zones above their baseline have a negative shortfall.
    """
    zone_revenue = checkpoint_rows(
        zone_kpi.select("market_id", "zone_id", "kpi_date", "revenue_usd")
    )
    series = zone_revenue.groupBy(
        "market_id", F.col("kpi_date").alias("anomaly_date")
    ).agg(total("revenue_usd").alias("metric_value"))
    comparison_days = filter_by_markets(
        _detect_outliers(series, ["market_id"], -1, sensitivity), markets
    ).select(
        "market_id",
        "anomaly_date",
        "baseline_days",
        (F.col("baseline_mean") - F.col("metric_value")).alias("drop"),
        F.explode(F.sequence(F.lit(0), F.lit(sensitivity.lookback))).alias("days_back"),
    )
    is_anomaly_date = F.col("days_back") == 0
    revenue = F.col("revenue_usd")
    return (
        comparison_days.withColumn("kpi_date", F.date_sub("anomaly_date", "days_back"))
        .join(zone_revenue, ["market_id", "kpi_date"])
        .groupBy("anomaly_date", "market_id", "zone_id", "baseline_days", "drop")
        .agg(
            total(F.when(is_anomaly_date, revenue)).alias("revenue_usd"),
            (total(F.when(~is_anomaly_date, revenue)) / F.col("baseline_days")).alias(
                "baseline_usd"
            ),
        )
        .withColumn("shortfall_usd", F.col("baseline_usd") - revenue)
        .withColumn("share_of_drop", F.col("shortfall_usd") / F.col("drop"))
        .drop("baseline_days", "drop")
    )


def idle_fleet(
    idle_hours: DataFrame,
    markets: DataFrame,
    zones: DataFrame,
    sensitivity: Sensitivity = DEFAULT_SENSITIVITY,
) -> DataFrame:
    """Detect days on which a zone's idle share rose far above its baseline."""
    series = idle_hours.select(
        F.col("snapshot_date").alias("anomaly_date"),
        "market_id",
        "zone_id",
        *_metric_columns(IDLE_FLEET, "idle_hours_pct"),
    )
    outliers = _detect_outliers(series, ["market_id", "zone_id"], 1, sensitivity)
    increase_pct_points = round_half_even(
        (F.col("metric_value") - F.col("baseline_mean")) * 100, 1
    )
    return _to_anomaly_log(
        with_zone(with_city(outliers, markets), zones),
        "%s / %s: idle share up %.1f percentage points",
        "city",
        "zone_name",
        increase_pct_points,
    )


def detect_maintenance_spikes(
    daily_repairs: DataFrame,
    markets: DataFrame,
    sensitivity: Sensitivity = DEFAULT_SENSITIVITY,
) -> DataFrame:
    """Detect spikes in a market's daily repair count, including on days without rides."""
    series = daily_repairs.select(
        F.col("event_date").alias("anomaly_date"),
        "market_id",
        *_metric_columns(MAINTENANCE_SPIKE, "maintenance_events"),
    )
    return _to_anomaly_log(
        with_city(_detect_outliers(series, ["market_id"], 1, sensitivity), markets),
        "%s: %d repairs against a mean of %.1f",
        "city",
        F.col("metric_value").cast("long"),
        round_half_even("baseline_mean", 1),
    )


def format_digest_lines(anomalies: DataFrame) -> DataFrame:
    """Return the key columns and a Markdown list item (``digest_line``) for each high-severity anomaly."""
    line = F.format_string(
        "- **%s** | %s | market=%d | z=%s | %s",
        F.col("anomaly_date").cast("string"),
        "anomaly_type",
        "market_id",
        F.col("z_score").cast("string"),
        F.regexp_replace("details", r"[\r\n]+", " "),
    )
    high_severity = anomalies.filter(F.col("severity") == "high")
    return high_severity.select(
        "anomaly_date",
        "market_id",
        "anomaly_type",
        "zone_id",
        line.alias("digest_line"),
    )


def parse_digest_lines(lines: DataFrame) -> DataFrame:
    """Parse the date, market, anomaly type and z-score from ``digest_line``, keeping the input columns."""
    pattern = r"^- \*\*(\S+)\*\* \| (\w+) \| market=(\S+) \| z=(\S+) \|"
    anomaly_date, anomaly_type, market_id, z_score = (
        F.regexp_extract("digest_line", pattern, n) for n in range(1, 5)
    )
    return lines.select(
        anomaly_date.try_cast("date").alias("anomaly_date"),
        market_id.try_cast("long").alias("market_id"),
        anomaly_type.alias("anomaly_type"),
        z_score.try_cast("double").alias("z_score"),
        "*",
    )


def market_outages(
    idle_hours: DataFrame,
    summary: DataFrame,
    markets: DataFrame,
    lookback: int = DEFAULT_SENSITIVITY.lookback,
) -> DataFrame:
    """Find runs of consecutive days on which a market has snapshots but no rides.

    Lost revenue is estimated from the days with rides in the ``lookback`` period before the outage.
    """
    snapshot_days = idle_hours.select(
        "market_id", F.col("snapshot_date").alias("day")
    ).distinct()
    daily_revenue = summary.select(
        "market_id", "summary_date", "total_revenue_usd"
    ).toDF("market_id", "day", "revenue")
    market_window = Window.partitionBy("market_id").orderBy(F.unix_date("day"))
    outages = (
        snapshot_days.join(daily_revenue, ["market_id", "day"], "full")
        .withColumn(
            "usual_revenue",
            F.avg("revenue").over(market_window.rangeBetween(-lookback, -1)),
        )
        .filter(F.col("revenue").isNull())
        .withColumn("outage", F.unix_date("day") - F.row_number().over(market_window))
        .groupBy("market_id", "outage")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").cast("int").alias("outage_days"),
            (F.count("*") * F.min_by("usual_revenue", "day")).alias("lost_revenue_usd"),
        )
    )
    return with_city(outages, markets).select(
        "market_id",
        "city",
        "first_date",
        "last_date",
        "outage_days",
        "lost_revenue_usd",
    )


def _metric_columns(anomaly_type: str, column: str) -> list[Column]:
    return [
        F.lit(anomaly_type).alias("anomaly_type"),
        F.lit(column).alias("metric_name"),
        F.col(column).cast("double").alias("metric_value"),
    ]


def _detect_outliers(
    series: DataFrame, keys: Sequence[str], direction: int, sensitivity: Sensitivity
) -> DataFrame:
    """Return outliers above (``direction`` 1) or below (-1) their baseline, with a ``severity`` column."""
    directional_z_score = F.col("z_score") * direction + THRESHOLD_TOLERANCE
    return (
        with_baseline(series, keys, "anomaly_date", sensitivity.lookback)
        .filter(
            (F.col("baseline_std") > 0) & (directional_z_score >= sensitivity.threshold)
        )
        .withColumn(
            "severity",
            F.when(directional_z_score >= sensitivity.high, "high").otherwise("medium"),
        )
    )


def _to_anomaly_log(
    outliers: DataFrame, template: str, *values: Column | str
) -> DataFrame:
    """Convert outliers to the anomaly log schema, formatting ``details`` from ``template``."""
    return outliers.select(
        "anomaly_date",
        "market_id",
        (
            "zone_id"
            if "zone_id" in outliers.columns
            else F.lit(None).cast("long").alias("zone_id")
        ),
        "anomaly_type",
        "metric_name",
        "metric_value",
        F.col("baseline_mean").alias("baseline_value"),
        round_half_even("z_score", 3).alias("z_score"),
        "severity",
        F.format_string(template, *values).alias("details"),
    )
