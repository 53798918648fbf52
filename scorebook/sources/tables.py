"""Read and write plain Parquet tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from scorebook import schemas
from scorebook.session import new_scratch_path
from scorebook.sources import files

_DECLARED_SCHEMAS = {
    **schemas.WAREHOUSE,
    **schemas.FEEDS,
    "team_sheets": schemas.TEAM_SHEETS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder.

    Cricket tables use declared schemas. Insurance table schemas are inferred from the files, since their
    columns determine the model's features.
    """
    reader = (
        spark.read.schema(_DECLARED_SCHEMAS[name])
        if name in _DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a path that must not exist yet, and return the written table."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_to_scratch(df: DataFrame, purpose: str) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to a table in the shared folder.

    Unlike a checkpoint, which inherits the planner's size estimate, the table reports its actual size. Iterative jobs
    need this because every join multiplies the estimates, until nothing is broadcast and query planning stalls.
    """
    return write_table(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def staged(
    df: DataFrame, purpose: str, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Materialize ``df`` as a temporary table, so it is computed once and each step reads only the columns it needs."""
    with files.temporary_folder(df.sparkSession, purpose) as folder:
        yield write_table(df, f"{folder}/rows", partition_by)


@contextmanager
def successive_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes each iteration's state as a table and then deletes the previous one."""
    with files.temporary_folder(spark, purpose) as folder:
        steps = count()

        def materialize_state(state: DataFrame) -> DataFrame:
            step = next(steps)
            written = write_table(state, f"{folder}/{step}")
            if step:
                files.remove_own_folder(spark, f"{folder}/{step - 1}")
            return written

        yield materialize_state
