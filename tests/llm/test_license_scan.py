"""Tests for license detection by diagonal voting, on synthetic texts with exact or edited notices."""

import random

import pytest

from candlewick.llm.license_scan import scan_licenses
from candlewick.llm.license_templates import NOTICES, Template
from tests.helpers import get_executed_plan, override_size_limits
from tests.llm.corpora import (
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

LICENSE_WORDS = [f"w{i}" for i in range(30)]
LICENSE_TEMPLATES = [Template("terms", " ".join(LICENSE_WORDS))]


def matches(spark, rows, *templates):
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows)), *templates
    )
    return [
        [
            (match.label, match.first_word, round(match.similarity, 3))
            for match in doc_matches
        ]
        for _, _, doc_matches in collect_sorted(scanned_df)
    ]


def test_detects_every_notice_at_correct_offset(spark):
    texts = [
        f"{generate_text(i, i)} {notice.text.upper()}, ka"
        for i, notice in enumerate(NOTICES)
    ]
    for i, (notice, doc_matches) in enumerate(
        zip(NOTICES, matches(spark, texts), strict=True)
    ):
        assert (notice.label, i, 1) in doc_matches
        assert {label for label, *_ in doc_matches} <= {notice.label, "cc-by", "gpl"}


def test_merges_adjacent_diagonals_across_insertions_and_deletions(spark):
    edited = (
        LICENSE_WORDS[:8]
        + ["x", "y"]
        + LICENSE_WORDS[8:15]
        + LICENSE_WORDS[16:22]
        + ["z"]
        + LICENSE_WORDS[23:]
    )
    fragmented = [
        word for i in range(0, 30, 5) for word in LICENSE_WORDS[i : i + 5] + ["x"] * 3
    ]
    swapped = LICENSE_WORDS[15:] + LICENSE_WORDS[:15]
    texts = [
        ["a", *edited],
        LICENSE_WORDS * 2,
        LICENSE_WORDS[3:],
        LICENSE_WORDS[:-7],
        fragmented,
        swapped,
    ]
    assert matches(spark, map(" ".join, texts), LICENSE_TEMPLATES) == [
        [("terms", 1, 0.867)],
        [("terms", 0, 1), ("terms", 30, 1)],
        [("terms", 0, 0.9)],
        *[[]] * 3,
    ]


def test_tolerates_small_random_edits(spark):
    def make_edited_text(rng):
        words = list(LICENSE_WORDS)
        for _ in range(3):
            index = rng.randrange(len(words))
            words[index : index + 1] = rng.choice([[], ["x"], ["x", words[index]]])
        return " ".join([generate_text(20, 0), *words, generate_text(20, 1)])

    actual = matches(
        spark,
        [make_edited_text(random.Random(seed)) for seed in range(200)],
        LICENSE_TEMPLATES,
    )
    assert all(
        len(doc_matches) == 1 and abs(doc_matches[0][1] - 20) <= 3
        for doc_matches in actual
    )


def test_distinguishes_notices_by_keyword(spark):
    texts = [
        "Licensed under the MIT License",
        "Released under the Foo License",
        "all rights, kept",
    ]
    assert matches(spark, texts) == [[("mit", 0, 0.8)], [], []]


@pytest.mark.parametrize("broadcast_rows", [None, 0])
def test_scans_edge_case_rows_independently(spark, broadcast_rows):
    long_text = generate_text(100_000, 0) + " cc by" * 2_000
    rows = [(None, "CC_BY"), (1, None), (2, ""), (4, long_text)]
    rows += [(3, "x cc by"), (3, "x cc by"), (3, "cc éby y z")]
    with override_size_limits(spark, broadcast_rows=broadcast_rows):
        assert matches(spark, rows) == [
            [("cc-by", 0, 1)],
            *[[]] * 2,
            *[[("cc-by", 1, 1)]] * 2,
            [],
            [("cc-by", offset, 1) for offset in range(100_000, 104_000, 2)],
        ]


def test_empty_input_returns_empty_result_and_plan_has_no_python_udfs(spark):
    result_df = scan_licenses(documents(spark, []))
    assert result_df.collect() == []
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
