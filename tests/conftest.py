import os
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from candlewick.session import CHECKPOINT_DIR, build_session
from tests.helpers import get_executed_plan
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # Task counts depend on this, so fixing it keeps plans the same on machines with few cores.
        "spark.default.parallelism": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Tests run many tiny jobs, so full JIT optimization would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "America/St_Johns",
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("candlewick-tests", "local[*]", conf)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the plans of checkpoints and Parquet writes, which the final plan no longer shows."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = DataFrameWriter.parquet

    def checkpoint_spy(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    def write_spy(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans
