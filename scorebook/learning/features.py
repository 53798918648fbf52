"""Fit imputation, scaling and categorical encoding on training data, and apply them to any DataFrame.

MLlib's stages are not used because they behave differently: its imputer uses an approximate median and does not
support strings, its scaler maps a constant column to 0.5, and its indexer collects every category to the driver.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.ml import Estimator
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import NumericType, StructField, StructType

from scorebook.functions.nested import all_of, record
from scorebook.functions.numbers import finite_or_null
from scorebook.learning.categories import (
    CATEGORY_TABLE_SCHEMA,
    MAX_FREQUENT_CATEGORIES,
    CategoryIndex,
    CategorySummary,
    count_categories,
)
from scorebook.learning.stages import FittedStage, Stage
from scorebook.operators.keyed import with_lookups
from scorebook.operators.quantiles import column_quantiles
from scorebook.session import run_concurrently

# Compact feature vector representation: scaled numeric values and category codes.
NUMBERS_COLUMN = "numbers"
CODES_COLUMN = "codes"

# One row per feature: ``value`` is e.g. its weight, and ``share`` is its mean over the training data.
FEATURE_VALUES_SCHEMA = "feature_no BIGINT, value DOUBLE, share DOUBLE"
MAX_BROADCAST_CATEGORIES = 250_000


class NumericStats(NamedTuple):
    """Training statistics for one numeric feature."""

    minimum: float
    median: float
    maximum: float


def compute_numeric_stats(
    train_df: DataFrame, columns: Iterable[StructField]
) -> dict[str, NumericStats]:
    """Compute the exact minimum, median and maximum of each column with at least one finite value."""
    finite_values = {
        column.name: finite_or_null(col(column.name)) for column in columns
    }
    return {
        name: NumericStats(*quantiles)
        for name, quantiles in column_quantiles(
            train_df, finite_values, [0, 0.5, 1]
        ).items()
    }


def impute_numeric(name: str, numeric_stats: Mapping[str, NumericStats]) -> Column:
    """Cast the feature to double and replace null or non-finite values with the training median, if available."""
    median = numeric_stats[name].median if name in numeric_stats else None
    return coalesce(finite_or_null(col(name).cast("double")), lit(median)).alias(name)


def min_max_scale(name: str, numeric_stats: Mapping[str, NumericStats]) -> Column:
    """Impute and min-max scale the feature, without clipping. Return null if it has no training statistics."""
    if name not in numeric_stats:
        return lit(None).cast("double").alias(name)
    minimum, _, maximum = numeric_stats[name]
    return (
        (impute_numeric(name, numeric_stats) - minimum) / (maximum - minimum or 1.0)
    ).alias(name)


def impute_categorical(column: StructField, modes: Mapping[str, str]) -> Column:
    """Replace nulls with the feature's training mode, if available."""
    return coalesce(
        column.name, lit(modes.get(column.name)).cast(column.dataType)
    ).alias(column.name)


def indicators(code: Column, n_categories: int) -> Column:
    """One-hot encode a 1-based category code as an int array. Code 0 yields all zeros."""
    zero = lit(0)
    one_hot = concat(
        array_repeat(zero, code - 1),
        array(lit(1)),
        array_repeat(zero, n_categories - code),
    )
    return when(code > 0, one_hot).otherwise(array_repeat(zero, n_categories))


class FeatureSpace(NamedTuple):
    """Feature vector layout, indexed from 1: the ``numbers``, then one one-hot block per element of ``codes``.

    It is stored as column metadata on the encoded DataFrame, so a regressor can read it from the previous stage.
    """

    n_numbers: int
    category_sizes: list[int]

    @classmethod
    def of(cls, encoded_df: DataFrame) -> Self:
        """Read the feature space from an encoded DataFrame's column metadata."""
        return cls(**encoded_df.schema[CODES_COLUMN].metadata)

    @property
    def starts(self) -> list[int]:
        """The offset of each one-hot block in the feature vector."""
        return list(accumulate(self.category_sizes, initial=self.n_numbers))[:-1]

    @property
    def size(self) -> int:
        """The total number of features."""
        return self.n_numbers + sum(self.category_sizes)

    def feature_no(self, block: int) -> Column:
        """Return the 1-based feature index of the block's active category, or null for an unseen category."""
        code = col(CODES_COLUMN)[block]
        return when(code > 0, code.cast("long") + self.starts[block])

    def dense_array(self) -> Column:
        """Return the features as a dense array."""
        blocks = [
            indicators(col(CODES_COLUMN)[index], size)
            for index, size in enumerate(self.category_sizes)
        ]
        return concat(
            NUMBERS_COLUMN, *[block.cast("array<double>") for block in blocks]
        ).alias("features")

    def sparse_vector(self) -> Column:
        """Return the features as an MLlib sparse vector with at most one entry per input, regardless of cardinality."""
        active_indices = array_compact(
            array(
                *[
                    self.feature_no(block) - 1
                    for block in range(len(self.category_sizes))
                ]
            )
        )
        vector = record(
            type=lit(0),
            size=lit(self.size),
            indices=concat(
                array(*map(lit, range(self.n_numbers))).cast("array<long>"),
                active_indices.cast("array<long>"),
            ),
            values=concat(
                NUMBERS_COLUMN, array_repeat(lit(1.0), F.size(active_indices))
            ),
        )
        # Spark cannot cast a struct to a vector, but a JSON round trip builds one without leaving the JVM.
        return from_json(
            to_json(record(vector=vector)), StructType().add("vector", VectorUDT())
        )["vector"]

    def with_values(
        self,
        encoded_df: DataFrame,
        output_col: str,
        lookup_df: DataFrame,
        blocks: Sequence[int],
        max_broadcast_categories: int = MAX_BROADCAST_CATEGORIES,
    ) -> DataFrame:
        """Add an array with the value of each block's category in a ``FEATURE_VALUES_SCHEMA`` table, defaulting to 0.

        For blocks larger than ``max_broadcast_categories``, only the frequent categories are broadcast.
        """
        large_block_filters = {
            block: col("feature_no").between(
                self.starts[block] + 1, self.starts[block] + self.category_sizes[block]
            )
            for block in blocks
            if self.category_sizes[block] > max_broadcast_categories
        }
        should_broadcast = all_of(
            [lit(True), *[~in_block for in_block in large_block_filters.values()]]
        ) | (col("share") * MAX_FREQUENT_CATEGORIES > 1)
        shuffle_lookups = {
            blocks.index(block): lookup_df.filter(in_block & ~should_broadcast).drop(
                "share"
            )
            for block, in_block in large_block_filters.items()
        }
        join_keys = [self.feature_no(block) for block in blocks]
        return with_lookups(
            encoded_df,
            output_col,
            join_keys,
            lookup_df.filter(should_broadcast).drop("share"),
            shuffle_lookups,
        )


class Preprocessor(FittedStage):
    """Model fitted by :class:`Preprocessing`. Inputs with no training values are excluded from the features.

    ``transform`` adds the compact feature vector, ``numbers`` and ``codes``, with one element per retained input.
    """

    input_schema = Param(
        Params._dummy(), "input_schema", "the input columns in order, with their types"
    )
    number_spreads = Param(
        Params._dummy(),
        "number_spreads",
        "each numeric input's minimum, median and maximum",
    )
    category_summaries = Param(
        Params._dummy(), "category_summaries", "each categorical input's size and fill"
    )

    category_table: DataFrame

    @property
    def inputs(self) -> StructType:
        """The schema of the input columns."""
        return StructType.fromJson(self.settings.input_schema)

    @property
    def spreads(self) -> dict[str, NumericStats]:
        """The training statistics of each numeric feature."""
        return {
            name: NumericStats(*stats)
            for name, stats in self.settings.number_spreads.items()
        }

    @property
    def categories(self) -> CategoryIndex:
        """The fitted index of the categorical features."""
        summaries = self.settings.category_summaries
        return CategoryIndex(
            self.category_table,
            {name: CategorySummary(*stats) for name, stats in summaries.items()},
        )

    @property
    def numeric_features(self) -> list[str]:
        """The input columns encoded in ``numbers``, in order."""
        return list(filter(self.spreads.get, self.inputs.names))

    @property
    def categorical_features(self) -> list[str]:
        """The input columns encoded in ``codes``, in order."""
        return list(filter(self.categories.size, self.inputs.names))

    @property
    def space(self) -> FeatureSpace:
        """The layout of the output feature vector."""
        return FeatureSpace(
            len(self.spreads),
            list(map(self.categories.size, self.categorical_features)),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = self.inputs
        numeric_stats = self.spreads
        categories = self.categories
        scaled = array(
            *[min_max_scale(name, numeric_stats) for name in self.numeric_features]
        ).cast("array<double>")
        imputed = {
            name: impute_categorical(inputs[name], categories.modes)
            for name in self.categorical_features
        }
        encoded_df = categories.with_codes(dataset, CODES_COLUMN, imputed).withColumn(
            NUMBERS_COLUMN, scaled
        )
        return encoded_df.withMetadata(CODES_COLUMN, self.space._asdict())

    def save_parts(self, spark: SparkSession, folder: str) -> None:
        self.category_table.write.parquet(f"{folder}/categories")

    def load_parts(self, spark: SparkSession, folder: str) -> None:
        self.category_table = spark.read.schema(CATEGORY_TABLE_SCHEMA).parquet(
            f"{folder}/categories"
        )


class Preprocessing(Stage, Estimator):
    """Estimator that fits the median and range of numeric inputs, and the mode and category index of the rest."""

    input_cols = Param(
        Params._dummy(),
        "input_cols",
        "the input columns, in order",
        TypeConverters.toListString,
    )
    category_cols = Param(
        Params._dummy(),
        "category_cols",
        "inputs that are categories whatever their type",
        TypeConverters.toListString,
    )
    defaults = {"category_cols": []}

    def _fit(self, dataset: DataFrame) -> Preprocessor:
        settings = self.settings
        inputs = [
            StructField(name, dataset.schema[name].dataType)
            for name in settings.input_cols
        ]
        numeric_columns = [
            column
            for column in inputs
            if isinstance(column.dataType, NumericType)
            and column.name not in settings.category_cols
        ]
        numeric_stats, categories = run_concurrently(
            dataset.sparkSession,
            lambda: compute_numeric_stats(dataset, numeric_columns),
            lambda: CategoryIndex.learn(
                count_categories(
                    dataset,
                    [column for column in inputs if column not in numeric_columns],
                )
            ),
        )
        model = Preprocessor(
            input_schema=StructType(inputs).jsonValue(),
            number_spreads=numeric_stats,
            category_summaries=categories.summaries,
        )
        model.category_table = categories.table
        return model
