"""Queries that clean and encode ``policies``, train and track models, and price ``quote_requests``."""

from collections.abc import Iterable
from contextlib import suppress
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit

from scorebook import schemas
from scorebook.functions.nested import record
from scorebook.learning import features
from scorebook.learning.categories import CategoryIndex, count_categories, compute_modes
from scorebook.learning.stages import PREDICTION_COLUMN, Regressor
from scorebook.operators.frames import create_small_df, repartition_if_underparallelized
from scorebook.plans.inputs import train_and_register_linear_model
from scorebook.premium import profiling, quotes
from scorebook.premium.comparison import compare_runs
from scorebook.premium.drift import build_drift_report
from scorebook.premium.evaluation import (
    cross_validate,
    join_predictions_to_labels,
    score_logged_runs,
)
from scorebook.premium.explanation import (
    compute_permutation_importance,
    compute_segment_errors,
)
from scorebook.premium.policies import (
    ID,
    LABEL,
    SPLIT,
    categorical_inputs,
    clean_policies,
    model_inputs,
    numeric_inputs,
    start_time,
    start_year,
    split_train_validation,
    with_split,
)
from scorebook.premium.registry import select_best_runs
from scorebook.premium.tuning import build_param_grid, tune
from scorebook.session import checkpoint, new_scratch_path
from scorebook.sources import files
from scorebook.sources.tables import read_table, staged, write_table


def _read_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policies")


def _split_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(clean_policies(_read_policies(spark, data_dir)))


def _get_training_rows(df: DataFrame) -> DataFrame:
    return split_train_validation(df)[0]


def _select_per_policy(df: DataFrame, columns: Iterable[Column]) -> DataFrame:
    return df.select(ID, SPLIT, *columns).distinct()


def _resolve_output_path(spark: SparkSession, output: str | None, name: str) -> str:
    return f"{output or new_scratch_path(spark, 'premium')}/{name}"


def policy_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's start time and year; both are null for an invalid date."""
    return (
        _read_policies(spark, data_dir)
        .select(ID, start_time(), start_year())
        .distinct()
    )


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the premium's exact quartiles and IQR outlier bounds."""
    return profiling.summarize_outliers(_read_policies(spark, data_dir))


def approx_policy_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the numeric features and the premium in a single scan."""
    return profiling.approximate_quartiles(_read_policies(spark, data_dir))


def iqr_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training table, dropping premium outliers and replacing the start date with its year."""
    return write_table(
        clean_policies(_read_policies(spark, data_dir)),
        _resolve_output_path(spark, output, "cleaned"),
    )


def feature_label_projection(
    spark: SparkSession, data_dir: str, n_rows: int = 5
) -> DataFrame:
    """Preview the features and premium label of the first ``n_rows`` cleaned rows, ordered by ID."""
    return (
        clean_policies(_read_policies(spark, data_dir))
        .orderBy(ID)
        .limit(n_rows)
        .drop(ID)
    )


def train_validation_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the policies partitioned by train/validation split and return each policy's split and row count."""
    written_df = write_table(
        _split_policies(spark, data_dir),
        _resolve_output_path(spark, output, "splits"),
        partition_by=SPLIT,
    )
    return written_df.groupBy(ID, SPLIT).agg(F.count("*").alias("n_rows"))


def median_impute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing numeric features with the training medians and save the fitted statistics."""
    policies_df = _split_policies(spark, data_dir)
    stats = features.compute_numeric_stats(
        _get_training_rows(policies_df), numeric_inputs(policies_df)
    )
    files.create_json(spark, _resolve_output_path(spark, output, "spreads.json"), stats)
    return _select_per_policy(
        policies_df,
        (
            features.impute_numeric(field.name, stats)
            for field in numeric_inputs(policies_df)
        ),
    )


def minmax_scale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Min-max scale the imputed numeric features using the training ranges and save the fitted statistics."""
    policies_df = _split_policies(spark, data_dir)
    stats = features.compute_numeric_stats(
        _get_training_rows(policies_df), numeric_inputs(policies_df)
    )
    files.create_json(spark, _resolve_output_path(spark, output, "spreads.json"), stats)
    return _select_per_policy(
        policies_df,
        (
            features.min_max_scale(field.name, stats)
            for field in numeric_inputs(policies_df)
        ),
    )


def mode_impute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing categorical features with the training modes and save those modes."""
    policies_df = _split_policies(spark, data_dir)
    modes = compute_modes(
        count_categories(
            _get_training_rows(policies_df), categorical_inputs(policies_df)
        )
    )
    files.create_json(spark, _resolve_output_path(spark, output, "modes.json"), modes)
    return _select_per_policy(
        policies_df,
        (
            features.impute_categorical(field, modes)
            for field in categorical_inputs(policies_df)
        ),
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode each policy's categorical features using the training categories and save the category index."""
    policies_df = _split_policies(spark, data_dir)
    inputs = categorical_inputs(policies_df)
    category_index = CategoryIndex.learn(
        count_categories(_get_training_rows(policies_df), inputs)
    )
    category_index.save(_resolve_output_path(spark, output, "encoding"))

    def encode_feature(index: int, name: str) -> Column:
        indicators = features.indicators(
            col(features.CODES_COLUMN)[index], category_index.size(name)
        )
        return record(
            feature=lit(name), category=col(name).cast("string"), indicators=indicators
        )

    imputed_df = _select_per_policy(
        policies_df,
        (features.impute_categorical(field, category_index.modes) for field in inputs),
    )
    indexed_df = category_index.with_codes(
        imputed_df,
        features.CODES_COLUMN,
        {field.name: col(field.name) for field in inputs},
    )
    return indexed_df.select(
        ID,
        inline(
            array(
                *[
                    encode_feature(index, field.name)
                    for index, field in enumerate(inputs)
                ]
            )
        ),
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE, R2 and RMSLE for each run in ``run_predictions``."""
    return score_logged_runs(
        read_table(spark, data_dir, "run_predictions"), _read_policies(spark, data_dir)
    )


def run_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each eligible run's promotion rate and confidence intervals for its RMSLE and gap to the best run."""
    labeled_predictions = join_predictions_to_labels(
        read_table(spark, data_dir, "run_predictions"), _read_policies(spark, data_dir)
    )
    return compare_runs(read_table(spark, data_dir, "model_runs"), labeled_predictions)


def _get_runs_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    runs_df = read_table(spark, data_dir, "model_runs")
    return checkpoint(
        runs_df.join(regression_metrics(spark, data_dir), "run_id", "left")
    )


def quote_conform(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Conform quote requests to the model's input schema, also writing unparseable requests to a quarantine table."""
    requests_df = read_table(spark, data_dir, "quote_requests")
    input_schema = model_inputs(schemas.POLICIES)
    write_table(
        quotes.refused_requests(requests_df, input_schema),
        _resolve_output_path(spark, output, quotes.REFUSED_TABLE),
    )
    return quotes.conform_requests(requests_df, input_schema)


def quote_batch_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and register a linear model, then use it to price every valid quote request."""
    model = train_and_register_linear_model(
        spark, data_dir, _resolve_output_path(spark, output, "registry")
    )
    return quotes.publish_prices(
        read_table(spark, data_dir, "quote_requests"),
        model,
        _resolve_output_path(spark, output, "quotes"),
    )


def quote_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly feature drift of quote requests relative to the training policies."""
    train_df = _get_training_rows(_split_policies(spark, data_dir))
    return build_drift_report(train_df, read_table(spark, data_dir, "quote_requests"))
