"""Helpers for creating, unioning, repartitioning and broadcasting DataFrames."""

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, inline, octet_length, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_BYTES = 64 << 20
SORTED_ROWS_PER_TASK = 1_000_000


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name. With ``allow_missing``, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows. They are serialized with Arrow, so reading them starts no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def with_fields_computed_once(
    df: DataFrame, struct_col: Column | str, keep_cols: Iterable[str]
) -> DataFrame:
    """Select ``keep_cols`` followed by the fields of an expensive struct, evaluating the struct only once.

    Predicate pushdown copies projected expressions into the filter. Such filters are not pushed past
    a generator, so the fields are unnested from a single-element array.
    """
    return df.select(*keep_cols, inline(array(struct_col)))


def repartition_if_underparallelized(
    df: DataFrame, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the input has fewer partitions than cores.

    ``scan`` is the source read that ``df`` derives from, and defaults to ``df``. Large inputs already
    have enough partitions and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_scan_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return df.repartition(cores) if n_scan_partitions < cores else df


def repartition_by_row_count(
    df: DataFrame, keys: Iterable[str], n_rows: int
) -> DataFrame:
    """Repartition by key before a window function, scaling the partition count with ``n_rows`` to limit task size.

    By default Spark sizes partitions by compressed bytes, which underestimates the memory that repetitive rows need.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(n_rows / SORTED_ROWS_PER_TASK)), *keys)


def measure_bytes(df: DataFrame) -> int:
    """Return the size in bytes of a stored or checkpointed DataFrame when serialized as JSON."""
    return df.agg(F.sum(octet_length(to_json(F.struct("*"))))).first()[0] or 0


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed DataFrame if it fits in ``max_bytes``; else joins shuffle it."""
    return broadcast(df) if measure_bytes(df) <= max_bytes else df
