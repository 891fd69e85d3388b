"""Tests that approximate distinct counts and percentiles stay within their stated error bounds."""

import bisect
import random

import pytest
from pyspark.sql import functions as F

from kickstand.operators import riders, zones
from kickstand.plans import audience, operations
from tests.builders import TODAY, day, market
from tests.compare import query_extract, values


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_percentiles(row, durations):
    durations, count = sorted(durations), len(durations)
    assert (row.rides, row.max_duration_sec) == (count, durations[-1])
    for quantile, estimate in (
        (0.5, row.p50_sec),
        (0.9, row.p90_sec),
        (0.99, row.p99_sec),
    ):
        min_rank = bisect.bisect_left(durations, estimate) + 1
        max_rank = bisect.bisect_right(durations, estimate)
        tolerance = 0.002 * count + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


@pytest.mark.parametrize("extract", ["sample_folder", "awkward_folder"])
def test_estimated_active_riders_are_close_to_exact_counts(spark, request, extract):
    folder = request.getfixturevalue(extract)
    _, exact_rows = query_extract(
        folder,
        """WITH placed AS (FROM rides JOIN dim_market USING (market_id) WHERE user_id IS NOT NULL)
           SELECT country_code, day, count(*) FILTER (ride_date = day),
               count(DISTINCT user_id) FILTER (day - ride_date < 7), count(DISTINCT user_id)
           FROM (SELECT DISTINCT country_code, ride_date AS day FROM placed) JOIN placed USING (country_code)
           WHERE day - ride_date BETWEEN 0 AND 29
           GROUP BY ALL""",
    )
    estimated_rows = values(audience.estimated_active_riders(spark, folder))
    for estimated, exact in zip(
        sorted(estimated_rows), sorted(exact_rows), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert_close_count(estimated[3], exact[3])
        assert_close_count(estimated[4], exact[4])


def test_sketches_stay_small_and_deduplicate_riders_across_markets(spark, frames):
    rides_df = spark.range(600_000).select(
        F.floor(F.col("id") / 2).cast("string").alias("user_id"),
        (F.col("id") % 2 + 1).alias("market_id"),
        F.when(F.col("id") < 400_000, day(-7)).otherwise(TODAY).alias("ride_date"),
    )
    sketches_df = riders.daily_sketches(rides_df)
    assert max(len(row.riders) for row in sketches_df.collect()) < 17_000
    *_, wau, mau = max(
        values(
            riders.estimate_rolling_active(
                sketches_df, frames.markets([market(1), market(2)])
            )
        )
    )
    assert_close_count(wau, 100_000)
    assert_close_count(mau, 300_000)


@pytest.mark.parametrize("extract", ["sample_folder", "awkward_folder"])
def test_percentile_rank_error_is_bounded_in_every_zone(spark, request, extract):
    folder = request.getfixturevalue(extract)
    _, groups = query_extract(
        folder,
        """SELECT market_id, start_zone_id, list(duration_sec)
           FROM rides WHERE duration_sec IS NOT NULL GROUP BY ALL""",
    )
    percentiles_by_zone = {
        row[:2]: row
        for row in operations.ride_duration_percentiles(spark, folder).collect()
    }
    assert len(percentiles_by_zone) == len(groups)
    for market_id, zone_id, durations in groups:
        assert_percentiles(percentiles_by_zone[market_id, zone_id], durations)


def test_percentile_rank_error_is_bounded_across_many_partitions(frames):
    rng = random.Random(1)
    durations = [int(rng.lognormvariate(12, 2)) for _ in range(200_000)]
    rides_df = frames.of(
        "market_id long, start_zone_id long, duration_sec long",
        [(1, 1, n) for n in durations],
    )
    assert_percentiles(
        zones.estimate_duration_percentiles(rides_df.repartition(40)).first(), durations
    )
