"""Monitor monthly feature drift between quote requests and a premium model's training data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    format_string,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    when,
    year,
)
from pyspark.sql.types import StructField, StructType

from scorebook.functions.nested import record
from scorebook.operators.keyed import join_null_safe
from scorebook.operators.quantiles import order_statistics
from scorebook.premium.policies import is_numeric, model_inputs
from scorebook.premium.quotes import BAD_COLUMN, conform_requests
from scorebook.session import checkpoint

_MIN_BUCKET_SHARE = 1e-4


def build_drift_report(
    train_df: DataFrame, requests_df: DataFrame, n_buckets: int = 10
) -> DataFrame:
    """Compute drift metrics per ``request_month`` and feature.

    Reports ``psi`` and the counts of valid requests, missing values, and out-of-range or unseen values.

    The population stability index (PSI) compares bucket shares. There is one bucket for nulls, one per training
    quantile range (deciles by default) or training category, and one for all unseen categories. PSI is null when
    the training data is empty.
    """
    input_schema = model_inputs(train_df.schema)
    edges = order_statistics(
        train_df, [field.name for field in input_schema if is_numeric(field)], n_buckets
    )
    n_train = train_df.count()
    join_keys = ["feature", "bucket"]
    baseline_df = (
        _bucketize_features(train_df, input_schema, edges)
        .groupBy(*join_keys)
        .agg((count("*") / max(n_train, 1)).alias("trained_share"))
    )
    # PSI contribution of a bucket with no requests. Use decimals so it can be subtracted exactly for non-empty buckets.
    empty_bucket_psi = _psi_term(lit(0.0), col("trained_share")).cast("decimal(28,20)")
    baseline_df = checkpoint(baseline_df.withColumn("if_empty", empty_bucket_psi))
    all_empty_psi_df = baseline_df.groupBy("feature").agg(
        F.sum("if_empty").cast("decimal(28,20)").alias("if_all_empty")
    )

    valid_df = conform_requests(requests_df, input_schema, "requested_at").filter(
        col(BAD_COLUMN).isNull()
    )
    month = format_string("%04d-%02d", year("requested_at"), F.month("requested_at"))
    valid_df = checkpoint(valid_df.withColumn("request_month", month))
    monthly_counts_df = valid_df.groupBy("request_month").agg(
        count("*").alias("n_requests")
    )
    is_unseen = isnull("outside") & isnotnull("bucket") & isnull("trained_share")
    request_counts_df = (
        _bucketize_features(valid_df, input_schema, edges)
        .groupBy("request_month", *join_keys, "outside")
        .count()
    )
    buckets_df = (
        join_null_safe(request_counts_df, baseline_df, join_keys, "left")
        .groupBy(
            "request_month",
            "feature",
            is_unseen,
            when(~is_unseen, col("bucket")),
            "trained_share",
            "if_empty",
        )
        .agg(
            F.sum("count").alias("count"),
            _count_where(isnull("bucket")).alias("n_missing"),
            _count_where(col("outside") | is_unseen).alias("n_outside"),
        )
    )
    non_empty_psi = F.sum(
        _psi_term(col("count") / col("n_requests"), col("trained_share"))
    )
    empty_psi = col("if_all_empty") - coalesce(F.sum("if_empty"), lit(0)).cast(
        "decimal(28,20)"
    )
    # Both lookups are small enough to broadcast: one row per calendar month and one row per feature.
    return (
        buckets_df.join(broadcast(monthly_counts_df), "request_month")
        .join(broadcast(all_empty_psi_df), "feature", "left")
        .groupBy("request_month", "feature", "n_requests", "if_all_empty")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_missing", "n_outside")],
            (non_empty_psi + empty_psi).alias("psi")
        )
        .drop("if_all_empty")
    )


def _bucketize_features(
    df: DataFrame, input_schema: StructType, edges: Mapping[str, list[float]]
) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with its ``bucket`` and an ``outside`` range flag if numeric."""

    def bucketize(field: StructField) -> Column:
        bucket = value = col(field.name)
        is_out_of_range = lit(None).cast("boolean")
        if is_numeric(field):
            low, *cuts, high = edges.get(field.name, (float("inf"), float("-inf")))
            bucket = sum(
                ((value > cut).cast("int") for cut in cuts), when(value.isNotNull(), 0)
            )
            is_out_of_range = ~value.between(low, high)
        return record(
            feature=lit(field.name),
            bucket=bucket.cast("string"),
            outside=is_out_of_range,
        )

    return df.select(
        *df.drop(*input_schema.names).columns,
        inline(array(*map(bucketize, input_schema)))
    )


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def _psi_term(actual_share: Column, expected_share: Column) -> Column:
    q, p = (
        greatest(share, lit(_MIN_BUCKET_SHARE))
        for share in (actual_share, expected_share)
    )
    return (q - p) * log(q / p)
