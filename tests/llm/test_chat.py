"""Tests for rendering chats from each participant's perspective. All chat turns are synthetic."""

import pytest

from candlewick.llm.chat import ChatTemplate, render_perspectives
from tests.helpers import get_executed_plan, override_size_limits
from tests.llm.corpora import collect_sorted, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
COMPACT_TEMPLATE = ChatTemplate("S:", "A:", "U(%s):", end=".", separator=" ")


def render_and_collect(spark, rows, **options):
    turns = with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    result = render_perspectives(turns, template=COMPACT_TEMPLATE, **options)
    return [
        (conv_id, perspective, text, [text[span.start : span.stop] for span in spans])
        for conv_id, perspective, _, _, text, spans, _ in collect_sorted(result)
    ]


def test_renders_each_participant_as_assistant(spark):
    messages = [
        ("system", "be kind"),
        ("ann", "hi 😀"),
        ("bo b", "yo"),
        ("cy", "hm"),
        ("ann", "bye"),
    ]
    assert render_and_collect(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
    ) == [
        (
            1,
            "ann",
            "S:be kind. A:hi 😀. U(bo_b):yo. U(cy):hm. A:bye. ",
            ["hi 😀.", "bye."],
        ),
        (1, "bo b", "S:be kind. U(ann):hi 😀. A:yo. U(cy):hm. U(ann):bye. ", ["yo."]),
        (1, "cy", "S:be kind. U(ann):hi 😀. U(bo_b):yo. A:hm. U(ann):bye. ", ["hm."]),
    ]


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, 0, "ann", "lost"),
        *[(1, 0, "ann", "b")] * 2,
        (1, 0, "ann", "a"),
        (1, None, None, "who"),
        (1, 1, "ann", None),
        (2, 0, "system", "alone"),
    ]
    assert render_and_collect(spark, rows) == [
        (None, "ann", "A:lost. ", ["lost."]),
        (1, "ann", "U(unknown):who. A:a. A:b. A:. ", ["a.", "b.", "."]),
        (2, None, "S:alone. ", []),
    ]


@pytest.mark.parametrize(
    "limits", [{}, {"task_rows": 20, "broadcast_rows": 0}], ids=str
)
def test_splits_long_conversation_into_parts(spark, limits):
    rows = [(1, 10 * turn, "ab"[turn % 2], str(turn)) for turn in range(100)]
    with override_size_limits(spark, **limits):
        parts = render_and_collect(
            spark, [*rows, rows[0], (2, 0, "c", "x" * 10**6)], messages_per_part=30
        )
    speaker_a_parts = [part for part in parts if part[1] == "a"]
    assert [len(spans) for *_, spans in speaker_a_parts] == [15, 15, 15, 5]
    assert "".join(text for _, _, text, _ in speaker_a_parts) == "".join(
        f"A:{turn}. U(b):{turn + 1}. " for turn in range(0, 100, 2)
    )
    assert len(parts) == 9 and parts[-1][3] == ["x" * 10**6 + "."]


def test_empty_input_returns_empty_result_and_plan_has_no_python_udfs(spark):
    result = render_perspectives(spark.createDataFrame([], TURNS_SCHEMA))
    assert result.collect() == []
    assert not any(
        word in get_executed_plan(result) for word in ("Python", "Arrow", "Pandas")
    )
