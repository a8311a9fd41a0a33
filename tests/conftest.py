import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("work")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tickwright-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")  # it walks the test runner's stack for every column
        .config("spark.checkpoint.dir", str(work))
        .config("spark.executorEnv.PYTHONPATH", str(REPO))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def messages(spark, rows):
    """A raw message frame from (exchange, format, payload[, seq, ingested_at]) tuples."""
    from datetime import datetime, timezone

    out = []
    for i, r in enumerate(rows):
        exchange, fmt, payload = r[:3]
        seq = r[3] if len(r) > 3 else i
        at = r[4] if len(r) > 4 else datetime(2026, 1, 1, tzinfo=timezone.utc)
        out.append((seq, exchange, fmt, payload, at))
    return spark.createDataFrame(out, "seq long, exchange string, format string, payload string, ingested_at timestamp")
