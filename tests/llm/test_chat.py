"""Tests for chat log deduplication and formatting. All conversations are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from kickstand.llm import chat, queries
from kickstand.llm.__main__ import main
from kickstand.llm.corpus import read_table
from tests.compare import assert_rows, column, values

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_format_conversations(rows):
    turns_by_id = defaultdict(list)
    ids_by_turns = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        turns_by_id[conv_id].append((role, text))
    for conv_id, turns in turns_by_id.items():
        ids_by_turns[tuple(turns)].append(conv_id)
    for turns, conv_ids in ids_by_turns.items():
        if not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in ids_by_turns
        ):
            text = "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
            )
            yield min(conv_ids), len(turns), len(conv_ids), text


def concat_parts(formatted_df):
    texts = F.sort_array(F.collect_list(F.struct("part", "subpart", "text")))["text"]
    return formatted_df.groupBy("conv_id", "n_turns", "copies").agg(
        F.array_join(texts, "")
    )


def test_query_matches_brute_force_without_python_in_tasks(
    spark, sample_folder, no_python_in_tasks
):
    rows = values(read_table(spark, sample_folder, "conversations"))
    assert_rows(
        concat_parts(queries.formatted_chats(spark, sample_folder)),
        reference_format_conversations(rows),
    )


def test_deduplicates_snapshots_across_parts_and_turn_numberings(frames):
    rng, rows = random.Random(1), []
    for conv_id in range(300):
        for turn in rng.sample(range(-2, 12), rng.randint(1, 5)):
            role, text = rng.choice([("user", "a"), ("use", "ra"), ("user", "b")])
            rows += [(conv_id, turn, role, text)] * rng.randint(1, 2)
    expected = list(reference_format_conversations(rows))
    assert 50 < len(expected) < 150 and max(row[2] for row in expected) > 1
    assert_rows(
        concat_parts(chat.format_chats(frames.of(TURNS_SCHEMA, rows), part_turns=3)),
        expected,
    )


def test_trained_spans_cover_assistant_turns_with_custom_template(frames):
    turns = [
        ("user", "Hi 😀"),
        ("assistant", "Héllo"),
        ("user", "[assistant] no"),
        ("assistant", ""),
    ]
    rows = [(1, turn_number, *turn) for turn_number, turn in enumerate(turns)]
    (row,) = chat.format_chats(
        frames.of(TURNS_SCHEMA, rows), chat.ChatTemplate("[", "] ", ";")
    ).collect()
    assert (
        row.text == "[user] Hi 😀;[assistant] Héllo;[user] [assistant] no;[assistant] ;"
    )
    assert [row.text[start:end] for start, end in row.trained_spans] == ["Héllo;", ";"]


def test_splits_long_conversation_into_bounded_parts(spark):
    turns_df = spark.range(5_000).selectExpr(
        "id AS turn", "'user' AS role", "CAST(id AS STRING) AS text"
    )
    logs_df = turns_df.withColumn("conv_id", F.lit(2)).union(
        turns_df.filter("turn < 4999").withColumn("conv_id", F.lit(1))
    )
    assert_rows(
        chat.format_chats(logs_df).select("conv_id", "n_turns", "part"),
        [(2, 5_000, n) for n in range(5)],
    )


def test_splits_tied_turn_numbers_into_subparts_preserving_order(
    frames, no_python_in_tasks
):
    tied_turns = [
        (turn, "user", str(i)) for i, turn in enumerate([None, 0, 0, 1] * 500)
    ]
    rows = [(conv_id, *turn) for conv_id in (None, 1) for turn in tied_turns] + [
        (None, 70, "user", "More"),
        (2, 0, "u", ""),
    ]
    turns_df = frames.of(TURNS_SCHEMA, rows)
    split_df = chat.format_chats(turns_df, part_turns=50)
    assert max(text.count("<|im_end|>") for text in column(split_df, "text")) <= 100
    unsplit_rows = values(
        chat.format_chats(turns_df, part_turns=5_000),
        "conv_id",
        "n_turns",
        "copies",
        "text",
    )
    assert {row[:2] for row in unsplit_rows} == {(None, 2_001), (2, 1)}
    assert_rows(concat_parts(split_df), unsplit_rows)


def test_handles_nulls_ties_long_texts_column_collisions_and_empty_input(frames):
    long_text = "z" * 500_000
    rows = [
        (None, 0, None, None),
        (1, 5, "u", "b"),
        (1, None, "u", "a"),
        (4, 0, "u", long_text),
    ]
    rows += [
        (conv_id, 0, "u", text)
        for conv_id, texts in ((2, "xy"), (3, "yx"))
        for text in texts
    ]
    turns_df = frames.of(TURNS_SCHEMA, rows).withColumns(
        {name: F.lit("old") for name in ("part", "digest", "copies")}
    )
    text_by_id = dict(
        row[::3]
        for row in values(
            concat_parts(chat.format_chats(turns_df, chat.ChatTemplate("", ":", ";")))
        )
    )
    assert text_by_id.pop(2) in ("u:x;u:y;", "u:y;u:x;")
    assert text_by_id == {None: "unknown:;", 1: "u:a;u:b;", 4: f"u:{long_text};"}
    assert column(chat.format_chats(frames.of(TURNS_SCHEMA, [])), "text") == []


def test_cli_writes_formatted_chats(spark, frames, tmp_path):
    frames.of(TURNS_SCHEMA, [(1, 0, "user", "Hi")]).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    main(["chats", str(tmp_path), str(tmp_path / "out")])
    assert column(spark.read.parquet(str(tmp_path / "out")), "text") == [
        "<|im_start|>user\nHi<|im_end|>\n"
    ]
