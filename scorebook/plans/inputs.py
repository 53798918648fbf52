"""Input helpers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from scorebook import schemas
from scorebook.cricket.documents import parse_documents
from scorebook.learning.linear import LeastSquares
from scorebook.operators.frames import repartition_if_underparallelized
from scorebook.operators.keyed import deduplicate_by_key
from scorebook.premium.model import PremiumModel
from scorebook.premium.policies import clean_policies
from scorebook.premium.registry import Registry
from scorebook.premium.training import EXPERIMENT, run_candidates
from scorebook.sources.archives import MAX_CONTENT_BYTES, unpack_archives
from scorebook.sources.tables import read_table


def read_warehouse_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four warehouse tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in schemas.WAREHOUSE}


def read_unpacked_archives(
    spark: SparkSession,
    data_dir: str,
    sample_size: int | None = None,
    max_content_bytes: int = MAX_CONTENT_BYTES,
) -> DataFrame:
    """Read and unpack the archives in ``match_archives``."""
    return unpack_archives(
        repartition_if_underparallelized(read_table(spark, data_dir, "match_archives")),
        sample_size,
        max_content_bytes,
    )


def read_parsed_files(
    spark: SparkSession, data_dir: str, layout: str | None = None
) -> DataFrame:
    """Read ``match_files``, deduplicate by ``file_id`` and parse the documents, optionally filtering by ``layout``."""
    files_df = read_table(spark, data_dir, "match_files")
    return parse_documents(
        repartition_if_underparallelized(
            deduplicate_by_key(files_df, ["file_id"]), files_df
        ),
        layout,
    )


def train_and_register_linear_model(
    spark: SparkSession, data_dir: str, registry_root: str
) -> PremiumModel:
    """Train a least-squares model on ``policies``, register it, and load it back from the registry."""
    registry = Registry(spark, registry_root)
    policies_df = clean_policies(read_table(spark, data_dir, "policies"))
    registry.register(
        run_candidates(policies_df, registry, {"Linear Regression": LeastSquares()})
    )
    return registry.load_production_model(EXPERIMENT)
