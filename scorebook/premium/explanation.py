"""Permutation feature importance and per-segment error analysis for premium models.

Both reports are model-agnostic because they only use predictions. They expect cleaned, held-out rows. Rows are
deduplicated, only the ID, feature and premium columns are read, and an empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from scorebook.functions.nested import record
from scorebook.functions.numbers import SEED, regression_metrics
from scorebook.learning.stages import PREDICTION_COLUMN
from scorebook.operators.quantiles import order_statistics
from scorebook.premium.model import PremiumModel
from scorebook.premium.policies import ID, LABEL, is_numeric

_PERMUTATION_GROUP_ROWS = 1000


def compute_permutation_importance(
    model: PremiumModel, df: DataFrame, n_repeats: int = 3, seed: int = SEED
) -> DataFrame:
    """Compute the permutation importance (Breiman, 2001) of each ``input_column``.

    ``rmse_increase`` is the increase over ``base_rmse`` when the feature's values are permuted across rows, averaged
    over ``n_repeats`` permutations; ``increase_stddev`` is its standard deviation. ``place`` is the 1-based rank, with
    ties broken by name. Rows are shuffled once for all features and repeats, and the permuted copies are aggregated
    map-side, in the tasks that generate them.
    """
    if n_repeats < 1:
        raise ValueError(f"at least one repeat is needed, not {n_repeats}")
    feature_names = model.preprocessor.inputs.names
    permuted_feature = col("_changed")
    feature_cols = [
        when(permuted_feature == name, col("donor")[name])
        .otherwise(col("own")[name])
        .alias(name)
        for name in feature_names
    ]
    permuted_df = (
        with_permuted_rows(_select_distinct_policies(model, df), n_repeats, seed)
        .select("own", posexplode("donors").alias("_repeat", "donor"))
        .withColumn("_changed", explode(array(*map(lit, [*feature_names, None]))))
        .select("_repeat", "_changed", col("own")[LABEL].alias(LABEL), *feature_cols)
    )
    error = col(PREDICTION_COLUMN) - col(LABEL)
    rmse_increase = col("rmse") - col("base")
    return (
        model.predict(permuted_df)
        .groupBy("_repeat", "_changed")
        .agg(sqrt(avg(error * error)).alias("rmse"))
        .withColumn(
            "base",
            F.max(when(permuted_feature.isNull(), col("rmse"))).over(
                Window.partitionBy("_repeat")
            ),
        )
        .filter(permuted_feature.isNotNull())
        .groupBy(permuted_feature.alias("input_column"))
        .agg(
            avg("base").alias("base_rmse"),
            avg(rmse_increase).alias("rmse_increase"),
            stddev_pop(rmse_increase).alias("increase_stddev"),
        )
        .withColumn(
            "place",
            row_number().over(
                Window.orderBy(F.round("rmse_increase", 9).desc(), "input_column")
            ),
        )
    )


def with_permuted_rows(
    df: DataFrame,
    n_permutations: int,
    seed: int = SEED,
    ring_rows: int = _PERMUTATION_GROUP_ROWS,
) -> DataFrame:
    """Return each row as ``own``, with a ``donors`` array in which each index holds one permutation of the rows.

    Input rows must be distinct. They are hashed into groups of about ``ring_rows`` and cyclically shifted within each
    group, which avoids a global sort. In a group too small to supply enough other rows, a row is paired with itself.
    """
    n_groups = df.count() // ring_rows + 1
    group_rows = col("ring")
    hashed_df = df.select(
        xxhash64(lit(seed), *df.columns).alias("draw"), struct("*").alias("own")
    )
    groups_df = hashed_df.groupBy(pmod("draw", lit(n_groups))).agg(
        sort_array(collect_list(struct("draw", "own"))).alias("ring")
    )

    def attach_shifted_rows(element: Column, index: Column) -> Column:
        shifted_rows = [
            group_rows[(index + offset) % size(group_rows)]["own"]
            for offset in range(1, n_permutations + 1)
        ]
        return record(own=element["own"], donors=array(*shifted_rows))

    return groups_df.select(inline(transform(group_rows, attach_shifted_rows)))


def compute_segment_errors(
    model: PremiumModel, df: DataFrame, n_bands: int = 10
) -> DataFrame:
    """Compute error metrics for each ``input_column``, segmented by ``category`` or, if numeric, by ``band``.

    Bands are 1-based bins split at exact quantiles, so equal values share a band. ``min_value`` and ``max_value`` give
    each band's observed range. Rows where the feature is missing have a null category and band. ``bias_z`` is the mean
    error (prediction minus label) in standard errors; an absolute value above about 3 indicates systematic bias. It is
    null when the errors have no variance.
    """
    policies_df = _select_distinct_policies(model, df)
    input_schema = model.preprocessor.inputs
    numeric_cols = [field.name for field in input_schema if is_numeric(field)]
    edges = order_statistics(policies_df, numeric_cols, n_bands)
    null_category, null_band, null_value = (
        lit(None).cast(dtype) for dtype in ("string", "int", "double")
    )

    def assign_segment(name: str) -> Column:
        if name not in numeric_cols:
            return record(
                input_column=lit(name),
                category=col(name).cast("string"),
                band=null_band,
                value=null_value,
            )
        value = col(name).cast("double")
        band = sum(
            ((value > edge).cast("int") for edge in edges.get(name, [])[1:-1]),
            when(value.isNotNull(), 1),
        )
        return record(
            input_column=lit(name), category=null_category, band=band, value=value
        )

    error = col(PREDICTION_COLUMN) - col(LABEL)
    return (
        model.predict(policies_df)
        .select(
            LABEL,
            PREDICTION_COLUMN,
            inline(array(*map(assign_segment, input_schema.names))),
        )
        .groupBy("input_column", "category", "band")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            count("*").alias("n_rows"),
            avg(LABEL).alias("mean_premium"),
            avg(PREDICTION_COLUMN).alias("mean_prediction"),
            try_divide(avg(error) * sqrt(count("*")), stddev_samp(error)).alias(
                "bias_z"
            ),
            *regression_metrics(col(LABEL), col(PREDICTION_COLUMN)),
        )
    )


def _select_distinct_policies(model: PremiumModel, df: DataFrame) -> DataFrame:
    return df.select(ID, *model.preprocessor.inputs.names, LABEL).distinct()
