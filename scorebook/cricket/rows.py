"""Flatten parsed documents into match, innings and delivery rows without a shuffle.

``parsed`` is the output of ``documents.parse_documents``; ``carry`` lists input columns to pass through to the
output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    transform,
)

from scorebook.functions.nested import array_sum


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the documents with no rejection reason."""
    return parsed.filter(col("reason").isNull())


def build_reject_rows(parsed: DataFrame, *carry: str) -> DataFrame:
    """Return rejected documents with their rejection reason and raw bytes."""
    return parsed.filter(col("reason").isNotNull()).select(
        *carry, "reason", "detail", "content"
    )


def build_outcome_rows(parsed: DataFrame, *carry: str) -> DataFrame:
    """Return one row per document with its match id and row counts, or its rejection reason."""
    return parsed.select(
        *carry,
        "n_bytes",
        "header.match_id",
        "innings_rows",
        "delivery_rows",
        "reason",
        "detail",
    )


def header_rows(parsed: DataFrame, *carry: str) -> DataFrame:
    """Return one match header per accepted document."""
    return accepted(parsed).select(*carry, "header.*")


def innings_rows(parsed: DataFrame, *carry: str) -> DataFrame:
    """Return one row per innings, including those with no deliveries. ``row_no`` is 1-based within each document."""
    innings = accepted(parsed).select(
        *carry, "header.match_id", posexplode("innings").alias("index", "one")
    )
    return innings.select(
        *carry, "match_id", "one.*", (col("index") + 1).alias("row_no")
    )


def delivery_rows(parsed: DataFrame, *carry: str) -> DataFrame:
    """Return one row per delivery, with a 1-based ``seq`` within its innings and ``row_no`` within its document.

    ``ball_key`` is the delivery's key in a v1 document.
    """
    innings = accepted(parsed).select(
        *carry,
        "header.match_id",
        transform("balls", F.size).alias("sizes"),
        posexplode(arrays_zip("innings", "balls")).alias("n_earlier", "one"),
    )
    innings_cols = ("inning_number", "batting_team", "bowling_team")
    offset = array_sum(F.slice("sizes", 1, "n_earlier"), lambda size: size).alias(
        "offset"
    )
    with_offsets = innings.select(
        *carry,
        "match_id",
        *[f"one.innings.{name}" for name in innings_cols],
        offset,
        "one.balls",
    )
    deliveries = with_offsets.select(
        "*", posexplode("balls").alias("index", "event")
    ).withColumn("seq", col("index") + 1)
    event_cols = ("event.*", "event.wicket.wicket_kind", "event.wicket.player_out")
    row_no = (col("offset") + col("seq")).alias("row_no")
    return deliveries.select(
        *carry, "match_id", *innings_cols, "seq", *event_cols, row_no
    ).drop("wicket")


def summarise_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate :func:`build_outcome_rows` output by ``match_format``, plus a grand total row with a null format."""
    aggregates = [
        count("*").alias("attempted"),
        count("reason").alias("rejected"),
        count_if(col("reason").isNull()).alias("accepted"),
        count_distinct("match_id").alias("distinct_matches"),
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("innings_rows", "delivery_rows")
        ],
    ]
    # Unlike a rollup, a separate global aggregate returns the grand total row even for an empty load.
    return (
        outcomes.groupBy("match_format")
        .agg(*aggregates)
        .unionByName(outcomes.agg(*aggregates), allowMissingColumns=True)
    )
