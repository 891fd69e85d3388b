"""Detect benchmark contamination in training documents using a positional inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.llm.positional_index import PositionalIndex

_DOCUMENT_KEYS = ["segment", "document"]


def find_contaminated_spans(
    index: PositionalIndex, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the word spans that match benchmark items, as ``doc_id``, ``item_id``, ``start`` and ``end``.

    Uses exact phrase matching when ``slop`` is 0, and proximity matching otherwise. See
    ``PositionalIndex.search`` for the parameters.
    """
    spans_df = index.search(benchmark_df, window, slop).join(
        index.documents(), _DOCUMENT_KEYS
    )
    return spans_df.select("doc_id", "item_id", "start", "end")


def contamination(
    index: PositionalIndex, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for every indexed row.

    ``n_hit`` counts the words covered by matching spans, counting overlaps once. ``item_ids`` holds the
    distinct ids of the matched items, sorted as strings; items with a null id count toward ``n_hit`` but
    are not listed. Null or empty text never matches, on either side. Duplicate documents each get a row,
    duplicate items have no effect, and an empty benchmark flags no documents. Other input columns are not read.
    """
    preceding_window = (
        Window.partitionBy(_DOCUMENT_KEYS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = F.greatest("start", F.max("end").over(preceding_window))
    hits_df = (
        index.search(benchmark_df, window, slop)
        .withColumn("newly_hit", F.greatest(F.col("end") - uncovered_start, F.lit(0)))
        .groupBy(_DOCUMENT_KEYS)
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        index.documents()
        .join(hits_df, _DOCUMENT_KEYS, "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )
