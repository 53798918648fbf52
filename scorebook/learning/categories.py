"""Categorical feature indexing, stored as a table and applied with joins to support any cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    lit,
    min_by,
    octet_length,
    struct,
)
from pyspark.sql.types import NumericType, StructField

from scorebook.functions.nested import record
from scorebook.operators.frames import create_small_df
from scorebook.operators.keyed import with_lookups
from scorebook.operators.ordering import running_totals
from scorebook.sources import files
from scorebook.sources.tables import materialize_to_scratch

MAX_BROADCAST_FEATURE_BYTES = 8 << 20
MAX_FREQUENT_CATEGORIES = 1000
CATEGORY_TABLE_SCHEMA = (
    "feature STRING, value STRING, code INT, count BIGINT, n_rows BIGINT"
)


class CategorySummary(NamedTuple):
    """Cardinality, estimated size in bytes and mode of a categorical feature."""

    size: int
    n_bytes: int
    mode: str


def count_categories(train_df: DataFrame, columns: Sequence[StructField]) -> DataFrame:
    """Count each ``feature``'s non-null values, cast to string. ``number`` is the sort key for numeric values."""
    if not columns:
        return create_small_df(
            train_df.sparkSession,
            [],
            "feature STRING, number INT, value STRING, count BIGINT",
        )
    feature_structs = [
        record(
            feature=lit(column.name),
            number=(
                col(column.name) if isinstance(column.dataType, NumericType) else lit(0)
            ),
            value=col(column.name).cast("string"),
        )
        for column in columns
    ]
    unpivoted_df = train_df.select(inline(array(*feature_structs))).filter(
        col("value").isNotNull()
    )
    return unpivoted_df.groupBy("feature", "number", "value").count()


def compute_modes(counts: DataFrame) -> dict[str, str]:
    """Return each feature's most frequent value, breaking ties by the smallest value."""
    mode = min_by("value", struct(-col("count"), "number", "value"))
    return dict(counts.groupBy("feature").agg(mode).collect())


@dataclass(frozen=True)
class CategoryIndex:
    """Maps every ``feature`` and ``value``, however rare, to a 1-based ``code`` in ascending value order."""

    table: DataFrame
    summaries: dict[str, CategorySummary]

    @classmethod
    def learn(cls, counts: DataFrame) -> Self:
        """Build the index from :func:`count_categories` output, collecting only one summary per feature."""
        indexed_df = running_totals(
            counts,
            ["number", "value"],
            {"code": lit(1)},
            ["feature"],
            overall={"n_rows": col("count")},
        )
        columns = ("feature", "value", col("code").cast("int"), "count", "n_rows")
        table = materialize_to_scratch(indexed_df.select(*columns), "categories")
        summaries = table.groupBy("feature").agg(
            count("*"),
            F.sum(octet_length("value") + 32),
            min_by("value", struct(-col("count"), "code")),
        )
        return cls(
            table,
            {
                feature: CategorySummary(*stats)
                for feature, *stats in summaries.collect()
            },
        )

    @property
    def modes(self) -> dict[str, str]:
        """The most frequent value of each feature, with ties broken by the smallest value."""
        return {feature: summary.mode for feature, summary in self.summaries.items()}

    def size(self, feature: str) -> int:
        """Return the feature's cardinality."""
        return self.summaries[feature].size if feature in self.summaries else 0

    def with_codes(
        self,
        df: DataFrame,
        output_col: str,
        values: Mapping[str, Column],
        max_bytes: int = MAX_BROADCAST_FEATURE_BYTES,
    ) -> DataFrame:
        """Add an array of category codes, one per feature, using 0 for null or unseen values. Supports streaming.

        Features up to ``max_bytes`` are broadcast in full. For larger features, only the frequent values are
        broadcast, which avoids skew in the join on the remaining values.
        """
        large_features = [
            feature
            for feature, summary in self.summaries.items()
            if summary.n_bytes > max_bytes
        ]
        should_broadcast = ~col("feature").isin(large_features) | (
            col("count") * MAX_FREQUENT_CATEGORIES > col("n_rows")
        )
        lookup_columns = [_key(col("feature"), col("value")), "code"]
        shuffle_lookups = {
            index: self.table.filter(
                ~should_broadcast & (col("feature") == feature)
            ).select(lookup_columns)
            for index, feature in enumerate(values)
            if feature in large_features
        }
        join_keys = [
            _key(lit(feature), value.cast("string"))
            for feature, value in values.items()
        ]
        return with_lookups(
            df,
            output_col,
            join_keys,
            self.table.filter(should_broadcast).select(lookup_columns),
            shuffle_lookups,
        )

    def save(self, folder: str) -> None:
        """Write the index table to ``<folder>/categories`` and its summaries to ``<folder>/categories.json``."""
        self.table.write.parquet(f"{folder}/categories")
        files.create_json(
            self.table.sparkSession, f"{folder}/categories.json", self.summaries
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written by :meth:`save`."""
        raw_summaries = files.read_json(spark, f"{folder}/categories.json")
        table = spark.read.schema(CATEGORY_TABLE_SCHEMA).parquet(f"{folder}/categories")
        return cls(
            table,
            {
                feature: CategorySummary(*stats)
                for feature, stats in raw_summaries.items()
            },
        )


def _key(feature: Column, value: Column) -> Column:
    """Build a composite join key so that all feature lookups can reuse one broadcast."""
    return concat(feature, lit("\0"), value)
