"""Track training runs and register the best models in append-only tables."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    lit,
    min_by,
    posexplode,
    struct,
    upper,
    when,
)

from scorebook.operators.frames import create_small_df
from scorebook.operators.keyed import latest_per_key
from scorebook.sources.store import Store

PRODUCTION = "Production"
FINISHED = "FINISHED"

_TRACKING_TABLE = "tracking"
_VERSIONS_TABLE = "model_versions"
_UNPROMOTED_TABLE = "unpromoted_experiments"
_SCHEMAS = {
    _TRACKING_TABLE: "experiment STRING, run_id STRING, kind STRING, name STRING, text_value STRING, number_value DOUBLE",
    _VERSIONS_TABLE: """experiment STRING, version BIGINT, run_id STRING, model_name STRING, stage STRING,
        rmsle DOUBLE, created_at TIMESTAMP_NTZ""",
    _UNPROMOTED_TABLE: "experiment STRING",
}


def build_tracking_entries(runs: DataFrame, metric_cols: Sequence[str]) -> DataFrame:
    """Return one row per run parameter, including ``model``, and one per non-null metric.

    Duplicate parameters keep their last value. Metric names are uppercased.
    """
    run_key = ("experiment", "run_id")
    model_param = struct(lit("model").alias("name"), col("model_name").alias("value"))
    exploded = runs.select(
        *run_key, posexplode(array_append(coalesce("params", array()), model_param))
    )
    named_params = exploded.select(*run_key, "pos", "col.*").filter(
        col("name").isNotNull()
    )
    param_entries = latest_per_key(named_params, [*run_key, "name"], ["pos"]).select(
        *run_key, lit("param").alias("kind"), "name", col("value").alias("text_value")
    )
    metric_entries = (
        runs.unpivot(list(run_key), list(metric_cols), "name", "number_value")
        .filter(col("number_value").isNotNull())
        .withColumns({"kind": lit("metric"), "name": upper("name")})
    )
    return param_entries.unionByName(metric_entries, allowMissingColumns=True)


def promotion_sort_key() -> Column:
    """Return the sort key for promotion (lowest is best), or null unless the run is finished and has an ``rmsle``.

    Scores are rounded to nine decimals. Ties are broken by the earliest start time, then the lowest ``run_id``.
    """
    is_eligible = (col("status") == FINISHED) & col("rmsle").isNotNull()
    return when(is_eligible, struct(F.round("rmsle", 9), "started_at", "run_id"))


def select_best_runs(runs: DataFrame) -> DataFrame:
    """Return the best run per experiment by :func:`promotion_sort_key`, with null run fields if none is eligible."""
    best_run = min_by(struct("run_id", "model_name", "rmsle"), promotion_sort_key())
    return (
        runs.groupBy("experiment")
        .agg(best_run.alias("best"))
        .select("experiment", "best.*")
    )
