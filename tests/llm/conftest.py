import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import make_edge_case_rows
from tests.support.compare import read_table_rows


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("corpus")
    rows = make_edge_case_rows()
    labels = [
        {
            "doc_id": row["doc_id"],
            "quality": (0, 1, None)[i % 3],
            "toxic": (0, 1, None, 0)[i % 4],
        }
        for i, row in enumerate(rows)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), tmp_dir / "labels.parquet")
    return str(tmp_dir)


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def documents(corpus_dir):
    """Return the corpus rows sorted by ``doc_id``, with null texts replaced by empty strings."""
    rows = sorted(
        read_table_rows(corpus_dir, "documents"), key=lambda row: row["doc_id"]
    )
    return [row | {"text": row["text"] or ""} for row in rows]


@pytest.fixture
def tiny_batches(spark):
    """Lower the Arrow batch size so groups of rows reach the Python workers in multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
