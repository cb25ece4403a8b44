import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("tradeflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tradeflow-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tradeflow-test-")


def _utc(t):
    if t is None:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.fixture(scope="session")
def bus_rows(odd_dir):
    """The odd-rows bus parsed, flagged and routed row by row in plain Python."""
    import pyarrow.parquet as pq

    from tests import brute
    t = pq.read_table(f"{odd_dir}/bus_messages.parquet").to_pylist()
    rows = []
    for r in t:
        p = brute.parse(r["body"])
        ill = brute.flag(p)
        disp, db, coll = brute.route(p, ill)
        text = None if r["body"] is None else r["body"].decode("utf-8", "replace")
        rows.append({**r, **p, "enqueued_time": _utc(r["enqueued_time"]), "is_illegal": ill,
                     "disposition": disp, "route_db": db, "route_collection": coll,
                     "blank": text is None or text.strip() == ""})
    return rows
