import pyarrow.parquet as pq
import pytest

from plinth.session import settings


@pytest.fixture
def no_broadcasts(spark):
    """Force the operators onto their large-data code paths: shuffle joins, split groups and graph contraction."""
    limits = {"spark.plinth.maxBroadcastBytes": 0, "spark.plinth.maxGroupRows": 25}
    with settings(spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(scope="session")
def sample_documents(samples):
    table = pq.read_table(
        samples / "sf0.001/documents.parquet",
        columns=["doc_id", "text", "lang", "source"],
    )
    return [tuple(row.values()) for row in table.to_pylist()]
