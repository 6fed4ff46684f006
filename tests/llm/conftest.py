import pyarrow.parquet as pq
import pytest

from routehealth.llm import rows


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Return a session with broadcast joins disabled, so joins shuffle as on a large corpus."""
    monkeypatch.setattr(rows, "MAX_BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
