"""Tests for chat template formatting. All conversations are synthetic."""

import hashlib
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import uses_python_udf
from tests.support import collect_sorted_tuples
from waybill.llm.chat import ChatTemplate, format_segments, join_segments
from waybill.llm.queries import chat_digests
from waybill.llm.tables import CONVERSATIONS
from waybill.sources.folders import literal_rows


def make_turns_df(spark, rows):
    return literal_rows(
        spark,
        [dict(zip(CONVERSATIONS.columns, row)) for row in rows],
        CONVERSATIONS.schema,
    )


def sha256_digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_formats_segments_with_loss_mask(spark):
    turns_df = make_turns_df(
        spark, [(1, 1, "assistant", "Hi<|im_end|>"), (1, 0, "user", "Hello")]
    )
    assert collect_sorted_tuples(
        format_segments(turns_df, ChatTemplate(loss_on_end=True)),
        "segment_no",
        "text",
        "loss",
    ) == [
        (0, "<|im_start|>user\n", False),
        (1, "Hello", False),
        (2, "<|im_end|>", False),
        (3, "\n", False),
        (4, "<|im_start|>assistant\n", False),
        (5, "Hi␛2", True),
        (6, "<|im_end|>", True),
        (7, "\n", False),
    ]


def test_state_machine_accepts_exactly_the_valid_role_sequences(spark):
    roles_by_code = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "?": None,
    }
    sequences = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in product(roles_by_code, repeat=length)
    ]
    rows = [
        (conv_id, turn, roles_by_code[code], "")
        for conv_id, sequence in enumerate(sequences)
        for turn, code in enumerate(sequence)
    ]
    valid_rows = (
        join_segments(format_segments(make_turns_df(spark, rows)))
        .filter("is_valid")
        .collect()
    )
    assert {sequences[row.conv_id] for row in valid_rows} == {
        "ua",
        "sua",
        "uaua",
        "uata",
        "suaua",
        "suata",
    }


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[T]", ": ", "[/T]", "", escape="\\")]
)
def test_adversarial_texts_and_roles_round_trip_exactly(spark, template):
    rng = random.Random(0)
    markers = [
        template.turn_start,
        template.turn_end,
        template.role_end,
        template.escape,
    ]
    fragments = [
        *markers,
        *(marker[:2] for marker in markers),
        *(marker[2:] for marker in markers),
        *"0123\n🚲",
    ]
    conversations = {
        conv_id: [
            (
                "".join(rng.choices(fragments, k=3)),
                "".join(rng.choices(fragments, k=conv_id % 9)),
            )
            for _ in range(3)
        ]
        for conv_id in range(200)
    }
    turns_df = make_turns_df(
        spark,
        [
            (conv_id, turn_no, *turn)
            for conv_id in conversations
            for turn_no, turn in enumerate(conversations[conv_id])
        ],
    )
    parsed_df = join_segments(format_segments(turns_df, template)).select(
        "conv_id", template.read_turns(F.col("text"))
    )
    assert {
        conv_id: list(map(tuple, turns)) for conv_id, turns in parsed_df.collect()
    } == conversations


@pytest.mark.parametrize(
    ("wrong_turn", "is_valid"), [(-1, True), (2501, False), (5999, False)]
)
def test_skewed_conversation_is_numbered_and_validated_across_slices(
    spark, wrong_turn, is_valid
):
    turns_df = spark.range(9000).selectExpr(
        "IF(id < 6000, NULL, id DIV 2) AS conv_id",
        "id AS turn",
        f"IF(id % 2 = 0 OR id = {wrong_turn}, 'user', 'assistant') AS role",
        "CAST(id AS STRING) AS text",
    )
    text_segments_df = format_segments(turns_df).filter(
        "conv_id IS NULL AND segment_no % 4 = 1"
    )
    assert collect_sorted_tuples(
        text_segments_df, "segment_no", "text", "is_valid"
    ) == [(4 * n + 1, str(n), is_valid) for n in range(6000)]


def test_digests_handle_edge_case_rows_and_column_collisions_without_python_udfs(spark):
    long_text = "é<|im_start|>" * 100_000
    ordered_turns = [
        (None, "user", "first"),
        (0, None, None),
        *[(1, "assistant", "a")] * 2,
        (1, "assistant", long_text),
    ]
    turns_df = make_turns_df(spark, [(7, *row) for row in reversed(ordered_turns)])
    digests_df = chat_digests(
        turns_df.withColumns(
            {name: F.lit("mine") for name in ("_slice", "turns", "loss")}
        )
    )
    expected_digest = sha256_digest(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    assert [row[:5] for row in digests_df.collect()] == [
        (7, 5, expected_digest, 2 + len(long_text), sha256_digest(["aa", long_text]))
    ]
    assert not uses_python_udf(digests_df)


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert chat_digests(make_turns_df(spark, [])).collect() == []
    for invalid_kwargs in ({"escape": "|"}, {"turn_end": "###"}, {"turn_start": ""}):
        with pytest.raises(ValueError):
            ChatTemplate(**invalid_kwargs)
