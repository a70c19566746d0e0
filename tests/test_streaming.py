"""Tests for streaming output tables across data corrections, interruptions and restarts."""

import os

import pytest
from pyspark.sql import functions as F
from candlewick.operators.indicators import next_bar_label
from candlewick.schema import MEMBER_SCORES_SCHEMA, RAW_BARS_SCHEMA
from candlewick.streaming.landing import CsvLandingLoader
from tests.helpers import hour, records

CSV_HEADER = "time,o,h,l,c,v\n"


def test_restarted_loader_ingests_only_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # Synthetic files; b.csv is intentionally malformed.
    batches = [
        {
            "a [1].csv": CSV_HEADER + "1,1,1,1,1,1\n1,2,2,2,2,2\n",
            "b.csv": CSV_HEADER + "1,1,1,x,1,1\n",
        },
        {"empty.csv": ""},
        {"c.csv": CSV_HEADER + "1,3,3,3,3,3\n"},
    ]
    for age_years, files in enumerate(batches):
        for name, content in files.items():
            (landing_dir / name).write_text(content)
            os.utime(landing_dir / name, (0, hour(-8_760 * age_years).timestamp()))
        loader = CsvLandingLoader(spark, str(landing_dir), str(tmp_path / "out"))
        loader.start().awaitTermination()
        assert loader.ledger.read().where(
            F.col("file_name").isin(*files)
        ).count() == len(files)

    assert sorted(
        loader.ledger.history().select("file_name", "status", "n_bars").collect()
    ) == [
        ("a [1].csv", "loaded", 1),
        ("b.csv", "malformed", 0),
        ("c.csv", "loaded", 1),
        ("empty.csv", "bad_header", 0),
    ]
    assert sorted(row.close for row in loader.bars.history().collect()) == [2, 3]
