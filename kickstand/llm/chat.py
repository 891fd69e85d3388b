"""Convert chat logs to training text by deduplicating cumulative snapshots and applying a chat template.

Many services log the whole conversation again after every turn. Each turn gets a rolling hash of the
conversation prefix; a conversation whose final hash occurs inside another is a snapshot of it.
Only SQL functions are used. Conversations are partitioned into parts by fixed ranges of turn numbers,
and parts skewed by tied turn numbers are split into subparts, so rendered row size does not grow with
conversation length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.session import broadcast_if_small
from kickstand.sources.scratch import stored

_PART_KEYS = ["conv_id", "part"]
_SUBPART_KEYS = [*_PART_KEYS, "subpart"]
_HASH_HALF_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for a turn's role and text, and the role to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def text(self, turns: Column) -> Column:
        """Render an array of turns, each with a ``role`` and a ``text``."""
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self._head(turn), self._body(turn))
            ),
            "",
        )

    def trained_spans(self, turns: Column) -> Column:
        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["end"] + F.length(self._head(turn))
            end = (start + F.length(self._body(turn))).alias("end")
            extended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end)
            )
            spans = F.when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return F.struct(end, spans.alias("spans"))

        initial = F.struct(F.lit(0), F.array()).cast(
            "struct<end: int, spans: array<struct<start: int, end: int>>>"
        )
        return F.aggregate(turns, initial, accumulate_spans)["spans"]

    def _head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.after_text))


def format_chats(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Deduplicate and render the conversations in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``n_turns``, ``copies``, ``part``, ``subpart``, ``text`` and ``trained_spans``.
    There is one row per range of ``part_turns`` turn numbers, so most conversations only have part 0. A part
    is split into subparts only if it has over twice that many distinct rows. Ordering by ``part`` and
    ``subpart`` reconstructs the conversation. See ``deduplicate_conversations`` for the deduplication rules.

    Each span holds the zero-based ``start`` and ``end`` code point offsets in ``text`` of a turn by the
    trained role, including its closing delimiter. Text is not escaped or truncated.
    """
    partitioned_df, hashed_df = _partition_turns(turns_df, part_turns)
    deduped_df = _drop_prefix_conversations(hashed_df).withColumnRenamed(
        "conv_id", "kept_id"
    )
    parts_df = (
        partitioned_df.join(
            broadcast_if_small(deduped_df),
            F.col("conv_id").eqNullSafe(F.col("kept_id")),
        )
        .groupBy("conv_id", "n_turns", "copies", "part", "subpart")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("turn", "digest", "role", "text"))
            ).alias("turns")
        )
    )
    rendered_cols = {
        "text": template.text(F.col("turns")),
        "trained_spans": template.trained_spans(F.col("turns")),
    }
    return parts_df.withColumns(rendered_cols).drop("turns")


def deduplicate_conversations(turns_df: DataFrame, part_turns: int = 1024) -> DataFrame:
    """Return the ``conv_id`` and ``n_turns`` of each conversation that is not a prefix of a longer one.

    Conversations are compared by their ordered roles and texts, regardless of turn numbering. Among exact
    duplicates the lowest id is kept, and ``copies`` holds their count.

    Duplicate rows count once. Distinct rows with the same turn number are all kept, ordered by hash.
    A null ``turn`` sorts first, a null ``role`` becomes ``unknown``, a null ``text`` becomes empty, and rows
    with a null ``conv_id`` form one conversation. Other columns are not read. Empty input yields no rows.
    """
    _, hashed_df = _partition_turns(turns_df, part_turns)
    return _drop_prefix_conversations(hashed_df)


def _drop_prefix_conversations(hashed_df: DataFrame) -> DataFrame:
    prefixes_df = stored(_prefix_hashes(hashed_df), "prefix-hashes")
    prefix_keys = ["position", *_HASH_HALF_COLUMNS]
    proper_prefixes_df = (
        prefixes_df.filter(F.col("position") < F.col("n_turns"))
        .select(prefix_keys)
        .distinct()
    )
    deduped_df = (
        prefixes_df.filter(F.col("position") == F.col("n_turns"))
        .groupBy(prefix_keys)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
        .join(proper_prefixes_df, prefix_keys, "left_anti")
    )
    return stored(
        deduped_df.select("conv_id", F.col("position").alias("n_turns"), "copies"),
        "maximal-chats",
    )


def _partition_turns(
    turns_df: DataFrame, part_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Assign ``part`` and ``subpart``, returning all turns and the distinct turn digests without their text."""
    normalized_df = _normalize_and_hash_turns(turns_df, part_turns)
    hashed_df = stored(
        normalized_df.select(*_PART_KEYS, "turn", "digest").distinct(), "turn-hashes"
    )
    splits_df = broadcast_if_small(_plan_skew_splits(hashed_df, part_turns))
    # Tied rows are ordered by digest. Digests are uniform, so equal-width ranges distribute the rows evenly.
    hash_fraction = (
        F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") / 2**32
    )
    subpart = F.coalesce(
        F.col("first_subpart") + F.floor(hash_fraction * F.col("subparts")), F.lit(0)
    )

    def assign_subparts(df: DataFrame) -> DataFrame:
        return _null_safe_join(["conv_id", "turn"], df, splits_df, "left").select(
            *df.columns, subpart.alias("subpart")
        )

    return assign_subparts(normalized_df), assign_subparts(hashed_df)


def _plan_skew_splits(hashed_df: DataFrame, part_turns: int) -> DataFrame:
    """Compute the number of ``subparts`` and the ``first_subpart`` for each turn number in a skewed part."""
    skewed_df = stored(
        hashed_df.groupBy(_PART_KEYS).count().filter(F.col("count") > 2 * part_turns),
        "crowded-parts",
    )
    running_total = F.sum("subparts").over(
        Window.partitionBy(_PART_KEYS).orderBy("turn")
    )
    splits_df = (
        _null_safe_join(
            _PART_KEYS, hashed_df, broadcast_if_small(skewed_df), "left_semi"
        )
        .groupBy(*_PART_KEYS, "turn")
        .agg(F.ceil(F.count("*") / part_turns).alias("subparts"))
        .select(
            "conv_id",
            "turn",
            "subparts",
            (running_total - F.col("subparts")).alias("first_subpart"),
        )
    )
    return stored(splits_df, "crowded-turns")


def _normalize_and_hash_turns(turns_df: DataFrame, part_turns: int) -> DataFrame:
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        F.greatest(F.floor(F.col("turn") / part_turns), F.lit(0)).alias("part"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return normalized_df.withColumn(
        "digest",
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)),
    )


def _prefix_hashes(hashed_df: DataFrame) -> DataFrame:
    """Compute each turn's ``position``, its conversation's ``n_turns``, and a rolling prefix hash.

    The prefix hash is the XOR of a 120-bit hash of each turn and its position. Like the position, it is
    computed as a running value within a part, combined with a carry from the preceding parts.
    """
    turn_window = Window.partitionBy(_SUBPART_KEYS).orderBy("turn", "digest")
    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy("part", "subpart").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.coalesce(F.sum("count").over(preceding_window), F.lit(0))
    counts_df = (
        hashed_df.groupBy(_SUBPART_KEYS)
        .count()
        .withColumns({"before": offset, "n_turns": F.sum("count").over(conv_window)})
    )
    ranked_df = _null_safe_join(
        _SUBPART_KEYS,
        hashed_df.withColumn("rank", F.row_number().over(turn_window)),
        counts_df,
    )
    ranked_df = ranked_df.withColumn("position", F.col("before") + F.col("rank"))

    turn_hash = F.sha2(
        F.concat(F.col("position").cast("string").cast("binary"), "digest"), 256
    )
    hash_halves = {
        name: F.conv(F.substring(turn_hash, 1 + 15 * i, 15), 16, 10).cast("long")
        for i, name in enumerate(_HASH_HALF_COLUMNS)
    }
    terms_df = ranked_df.withColumns(hash_halves)
    totals_df = terms_df.groupBy(_SUBPART_KEYS).agg(
        *(F.bit_xor(name).alias(name) for name in _HASH_HALF_COLUMNS)
    )
    carries_df = totals_df.select(
        *_SUBPART_KEYS,
        *(
            F.bit_xor(name).over(preceding_window).alias(f"{name}_carry")
            for name in _HASH_HALF_COLUMNS
        ),
    )
    running_df = terms_df.withColumns(
        {name: F.bit_xor(name).over(turn_window) for name in _HASH_HALF_COLUMNS}
    )
    prefix_hash_cols = [
        F.col(name).bitwiseXOR(F.coalesce(f"{name}_carry", F.lit(0))).alias(name)
        for name in _HASH_HALF_COLUMNS
    ]
    return _null_safe_join(_SUBPART_KEYS, running_df, carries_df).select(
        "conv_id", "position", "n_turns", *prefix_hash_cols
    )


def _null_safe_join(
    join_keys: list[str], left_df: DataFrame, right_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality."""
    key = F.struct(*join_keys)
    return (
        left_df.withColumn("key", key)
        .join(right_df.withColumn("key", key).drop(*join_keys), "key", how)
        .drop("key")
    )
