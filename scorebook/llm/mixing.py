"""Resample sources to target mixture weights using entropy balancing.

The per-document sampling rates minimise the relative entropy to sampling every document once, subject to every source
supplying its target word count and no rate exceeding ``max_repeats``. The solution is an exponential tilting,
``min(max_repeats, exp(tilt * size))``, with one dual variable, the tilt, per source. Long documents therefore deviate
most from a rate of 1. The tilts are solved with Newton's method, using gradients and Hessians aggregated in Spark,
and systematic rounding converts the rates to integer copy counts.

Weights, targets and tilts are stored in a table with one row per source, which scales to one source per web host.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    sequence,
    when,
    xxhash64,
)

from scorebook.llm import corpus
from scorebook.operators.frames import broadcast_if_small, create_small_df
from scorebook.operators.keyed import join_lookup, join_null_safe
from scorebook.operators.ordering import number_rows, running_totals
from scorebook.sources.tables import materialize_to_scratch, staged, successive_tables

# A mapping from source to weight, or a function that adds ``weight`` to a table of ``source`` and ``source_size``.
Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]

_FIXED_POINT_SCALE = 1 << 20
_TOLERANCE = 1e-5
_MAX_STEPS = 200


def cycling_weights(pattern: Sequence[float]) -> Weights:
    """Return weights that cycle through ``pattern`` over the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        pattern_idx = ((col("place") - 1) % len(pattern)).cast("int")
        numbered = number_rows(sources, [asc_nulls_last("source")])
        return numbered.withColumn(
            "weight", get(lit(list(map(float, pattern))), pattern_idx)
        )

    return assign_weights


def plan_mixture(
    docs: DataFrame, weights: Weights, max_repeats: int = 3, budget: float = 1.0
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``rate`` and ``copies``.

    ``budget`` times the total word count is allocated to the sources by weight. Null is treated as a source of its own,
    and a source without a weight is excluded from the mix. Each source ends up within one document's size of its
    target, and the result is deterministic. Documents without words get no copies. Duplicate rows are counted and
    assigned copies separately.
    """
    size = F.size(corpus.words(col("text"))).cast("long")
    doc_sizes = corpus.texts(docs, col("source").cast("string")).select(
        "doc_id", "source", size.alias("size")
    )
    with (
        staged(doc_sizes, "sizes") as rows,
        staged(rows.groupBy("source", "size").count(), "size-counts") as histogram,
        staged(_attach_source_weights(histogram, weights), "source-weights") as sources,
        successive_tables(docs.sparkSession, "tilts") as checkpoint,
    ):
        tilts = _solve_tilts(
            histogram,
            with_targets(sources, max_repeats, budget),
            max_repeats,
            checkpoint,
        )
        doc_rates = join_lookup(rows, tilts, ["source"]).withColumn(
            "rate", _sampling_rate(max_repeats)
        )
        return _round_to_copies(doc_rates.drop("tilt"))


def mix_sources(
    docs: DataFrame, weights: Weights, max_repeats: int = 3, budget: float = 1.0
) -> DataFrame:
    """Replicate each row, with all its columns, by the number of copies that :func:`plan_mixture` assigns to it.

    Rows that share a ``doc_id`` are sampled separately, by their own size and source, at most ``max_repeats`` times.
    """
    rows = corpus.with_unique_doc_id(docs)
    plan = plan_mixture(
        rows.select("doc_id", "row.text", "row.source"), weights, max_repeats, budget
    )
    copy_counts = materialize_to_scratch(
        plan.filter(col("copies") > 0).select("doc_id", "copies"), "copies"
    )
    sampled = rows.join(broadcast_if_small(copy_counts), "doc_id")
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def with_targets(sources: DataFrame, max_repeats: int, budget: float) -> DataFrame:
    """Add each source's ``target`` word count to a materialized table of ``source_size`` and ``weight``.

    Uses water-filling: any allocation above ``max_repeats`` times a source's size is redistributed among the other
    sources until none exceeds its cap. Redistribution only ever raises ``level``, the words per unit of weight, so no
    per-source state is needed between iterations.
    """
    weight = col("weight")
    cap = max_repeats * col("source_size")
    level, n_capped = 0.0, -1
    while True:
        is_capped = level * weight > cap
        totals = sources.agg(
            F.sum("source_size").alias("words"),
            count_if(is_capped).alias("n_capped"),
            F.sum(when(is_capped, cap).otherwise(0)).alias("capped_words"),
            _sum(when(~is_capped, weight), digits=18).alias("free_weight"),
            bool_or(weight < 0).alias("any_negative"),
        ).first()
        if totals.any_negative:
            raise ValueError("weights must not be negative")
        if totals.n_capped <= n_capped or not totals.free_weight:
            return sources.withColumn(
                "target", least(level * weight, cap.cast("double"))
            )
        level = (budget * totals.words - totals.capped_words) / totals.free_weight
        n_capped = totals.n_capped


def _attach_source_weights(histogram: DataFrame, weights: Weights) -> DataFrame:
    sources = histogram.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    if callable(weights):
        weighted = weights(sources)
    else:
        weight_rows = [
            {"source": source, "weight": weight} for source, weight in weights.items()
        ]
        lookup = create_small_df(
            sources.sparkSession, weight_rows, "source string, weight double"
        )
        weighted = join_null_safe(sources, lookup, ["source"], "left")
    return weighted.select(
        *sources.columns,
        coalesce(col("weight").cast("double"), lit(0.0)).alias("weight"),
    )


def _sum(column: Column, digits: int = 9) -> Column:
    """Sum in decimal arithmetic, so the result does not depend on row order."""
    return F.sum(column.cast(f"decimal(38,{digits})")).cast("double")


def _sampling_rate(max_repeats: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_repeats)))
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _target_tolerance() -> Column:
    return _TOLERANCE * greatest("target", lit(1.0))


def _solve_tilts(
    histogram: DataFrame,
    sources: DataFrame,
    max_repeats: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Minimise the dual. Each document has one source, so the Hessian is diagonal and all tilts update in parallel."""
    size = col("source_size")
    target = col("target")
    boundary_tilt = when(target <= 0, -math.inf).when(
        target >= max_repeats * size - _target_tolerance(), math.inf
    )
    initial_cols = {
        "tilt": coalesce(boundary_tilt, lit(0.0)),
        "solved": boundary_tilt.isNotNull(),
    }
    # Non-empty documents have size >= 1, so the low tilt supplies at most the target and the high tilt at least that.
    target_ratio = least(target / greatest(size, lit(1)), lit(1.0))
    bracket = {
        "low": log(greatest(target_ratio, lit(1e-300))),
        "high": lit(math.log(max_repeats)),
    }
    state = sources.withColumns(initial_cols | bracket)
    for _ in range(_MAX_STEPS):
        state = checkpoint(_newton_step(histogram, state, max_repeats))
        if state.filter(~col("solved")).isEmpty():
            return state.select("source", "source_size", "target", "tilt")
    raise ArithmeticError(f"the tilts did not converge in {_MAX_STEPS} steps")


def _newton_step(histogram: DataFrame, state: DataFrame, max_repeats: int) -> DataFrame:
    """Update each unconverged tilt. Even the largest source contributes only one row per distinct size to the join.

    The rate cap flattens the dual, so a step that would leave the current bracket falls back to bisection.
    """
    rate = _sampling_rate(max_repeats)
    tilt = col("tilt")
    residual = col("supplied") - col("target")
    words = rate * col("size") * col("count")
    terms = {
        "supplied": words,
        "curvature": when(rate < max_repeats, words * col("size")).otherwise(0.0),
    }
    low = when(residual < 0, tilt).otherwise(col("low"))
    high = when(residual > 0, tilt).otherwise(col("high"))
    candidate = tilt - residual / greatest("curvature", lit(1e-12))
    converged = col("solved") | (F.abs(residual) <= _target_tolerance())
    next_tilt = (
        when(converged, tilt)
        .when((low < candidate) & (candidate < high), candidate)
        .otherwise((low + high) / 2)
    )
    return (
        join_null_safe(histogram, state, ["source"])
        .groupBy(*state.columns)
        .agg(*[_sum(term).alias(name) for name, term in terms.items()])
        .withColumns({"tilt": next_tilt, "solved": converged, "low": low, "high": high})
        .drop(*terms)
    )


def _round_to_copies(doc_rates: DataFrame) -> DataFrame:
    """Round rates to integer copies, adding one each time a source's cumulative rate crosses a half-integer.

    Documents are ordered by size, so one document's rounding error is offset by a neighbour of similar size.
    """
    scaled_rate = F.round(col("rate") * _FIXED_POINT_SCALE).cast("long")
    with_sort_key = doc_rates.withColumn("order", xxhash64("doc_id"))
    cumulative = running_totals(
        with_sort_key, [desc("size"), "order"], {"so_far": scaled_rate}, ["source"]
    )

    def round_half_up(value: Column) -> Column:
        return call_function(
            "div", value + _FIXED_POINT_SCALE // 2, lit(_FIXED_POINT_SCALE)
        )

    return cumulative.select(
        *doc_rates.columns,
        (
            round_half_up(col("so_far")) - round_half_up(col("so_far") - scaled_rate)
        ).alias("copies"),
    )
