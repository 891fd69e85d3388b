"""Distributed row numbers and medians match the results of a single sort."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kickstand.operators.ranking import compute_exact_medians, with_row_number
from tests.compare import assert_rows


def test_row_numbers_are_consecutive_across_range_partitions(frames, configured):
    configured("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    riders = [
        (rng.choice([1, 1, 1, 1, 2, None]), rng.randrange(3), n) for n in range(2000)
    ]
    df = frames.of("market long, revenue int, rider int", [*riders, (3, 0, 0)])
    order = [F.desc("revenue"), "rider"]
    expected_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy("market").orderBy(*order))
    )
    assert_rows(with_row_number(df, "place", key="market", order=order), expected_df)


@pytest.mark.parametrize("band_width", [0.5, 10.0, 1e9])
def test_medians_are_exact_for_any_band_width(frames, band_width):
    rng = random.Random(2)
    groups = {
        "one": [5.0],
        "far apart": [-70.0, 300.0],
        "tied": [1.0, 2.0, 2.0, 9.0],
        "tied halves": [1.0, 1.0, 4.0, 4.0],
        "odd": [rng.uniform(-50, 50) for _ in range(301)],
        None: [float(rng.randrange(40)) for _ in range(400)],
    }
    rows = [
        (key, value) for key, group in groups.items() for value in [*group, None]
    ] + [("empty", None)]
    result_df = compute_exact_medians(
        frames.of("key string, value double", rows),
        "value",
        key="key",
        band_width=band_width,
    )
    assert_rows(
        result_df, [(key, statistics.median(group)) for key, group in groups.items()]
    )
