"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest

from candlewick.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONF_KEY,
    limit_arrow_batch_size,
)

TEXT_BYTES = 50_000


@pytest.mark.parametrize("own_size", [None, 3 * BATCH_BYTES])
def test_uses_default_batch_size_unless_session_overrides_it(spark, own_size):
    def count_batch_rows(batches):
        return (pa.record_batch({"n_rows": [len(batch)]}) for batch in batches)

    session = spark.newSession()
    if own_size:
        session.conf.set(BATCH_BYTES_CONF_KEY, str(own_size))
    limit_arrow_batch_size(session)
    texts = session.range(0, 300, 1, 1).selectExpr(
        f"lpad(id, {TEXT_BYTES}, 'x') AS text"
    )
    counts = [
        n_rows
        for (n_rows,) in texts.mapInArrow(count_batch_rows, "n_rows long").collect()
    ]
    assert sum(counts) == 300
    assert max(counts) * TEXT_BYTES == pytest.approx(
        own_size or BATCH_BYTES, abs=TEXT_BYTES
    )
