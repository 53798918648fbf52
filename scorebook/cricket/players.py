"""Player career statistics, batter-bowler match-ups and incrementally maintained totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, lit

from scorebook.cricket import rows
from scorebook.cricket.merging import (
    LOAD_ORDER,
    filter_newer_versions,
    get_latest_versions,
)
from scorebook.functions import measures
from scorebook.operators.frames import broadcast_if_small, create_small_df
from scorebook.operators.keyed import latest_per_key
from scorebook.operators.ordering import running_totals, rolling_totals
from scorebook.session import checkpoint
from scorebook.sources.store import Store

BATTER_TOTALS = "batter_totals"

_LEDGER = "match_contributions"
_VERSIONS = "applied_versions"
_VERSION_SCHEMA = (
    "match_id STRING, published_at TIMESTAMP_NTZ, file_id BIGINT, path STRING"
)


def batter_career_progress(
    deliveries: DataFrame, headers: DataFrame, recent_matches: int = 10
) -> DataFrame:
    """Return cumulative runs and a rolling strike rate per batter and match. Undated matches are excluded."""
    match_dates = headers.filter(col("match_date").isNotNull()).select(
        "match_id", "match_date"
    )
    scores = (
        deliveries.filter(col("batter").isNotNull())
        .groupBy("batter", "match_id")
        .agg(measures.balls(), measures.player_runs().alias("runs"))
        .join(match_dates, "match_id")
    )
    runs, balls = col("runs"), col("balls")
    career_totals = running_totals(
        scores,
        ["match_date", "match_id"],
        {"match_no": lit(1), "career_runs": runs},
        ["batter"],
    )
    rolling_measures = {"recent_runs": runs, "recent_balls": balls}
    return rolling_totals(
        career_totals, ["batter"], "match_no", rolling_measures, recent_matches
    ).select(
        "batter",
        "match_id",
        "match_date",
        "match_no",
        "balls",
        "runs",
        "career_runs",
        measures.strike_rate("recent_runs", "recent_balls").alias("recent_strike_rate"),
    )


def batter_bowler_matchups(deliveries: DataFrame) -> DataFrame:
    """Return head-to-head statistics for each batter-bowler pair, with the batter's overall strike rate."""
    is_dismissed = col("wicket_kind").isNotNull() & (col("player_out") == col("batter"))
    matchups = (
        deliveries.filter(col("batter").isNotNull())
        .groupBy("batter", "bowler")
        .agg(
            count_distinct("match_id").alias("n_matches"),
            measures.balls(),
            measures.player_runs().alias("runs"),
            count_if(is_dismissed).alias("dismissals"),
        )
    )
    overall_measures = {"all_runs": col("runs"), "all_balls": col("balls")}
    return (
        running_totals(matchups, ["bowler"], {}, ["batter"], overall_measures)
        .filter(col("bowler").isNotNull())
        .withColumn("strike_rate", measures.strike_rate("runs"))
        .withColumn(
            "overall_strike_rate", measures.strike_rate("all_runs", "all_balls")
        )
        .drop(*overall_measures)
    )


def _aggregate_batter_matches(deliveries: DataFrame) -> DataFrame:
    """Aggregate ``balls`` and ``runs`` by match and batter, excluding null batters."""
    valid_deliveries = deliveries.filter(col("batter").isNotNull())
    return valid_deliveries.groupBy("match_id", "batter").agg(
        measures.balls(), measures.player_runs().alias("runs")
    )


def _aggregate_batter_totals(contributions: DataFrame) -> DataFrame:
    return (
        contributions.groupBy("batter")
        .agg(*measures.sum_columns("balls", "runs"))
        .filter(col("balls") > 0)
    )


def save_batter_totals(store: Store, deliveries: DataFrame) -> None:
    """Fully recompute batter totals and store them with a ledger of per-match contributions."""
    batch = store.begin()
    ledger = batch.write(_LEDGER, _aggregate_batter_matches(deliveries), replace=True)
    empty_versions = create_small_df(store.spark, [], _VERSION_SCHEMA)
    batch.write_all(
        {BATTER_TOTALS: _aggregate_batter_totals(ledger), _VERSIONS: empty_versions},
        replace=True,
    ).commit()


def update_batter_totals(store: Store, parsed: DataFrame) -> DataFrame:
    """Incrementally update the stored totals from staged, parsed documents and return them.

    Versions no newer than the one already applied are ignored. A match's previous contribution is retracted using
    the ledger, so stored deliveries are never read, and loads can overlap, repeat or arrive late.
    """
    applied_versions = latest_per_key(store.read(_VERSIONS), ["match_id"], LOAD_ORDER)
    newer_versions = checkpoint(
        filter_newer_versions(get_latest_versions(parsed), applied_versions).select(
            "match_id", *LOAD_ORDER
        )
    )
    if not newer_versions.isEmpty():
        version_keys = broadcast_if_small(newer_versions)
        old_contributions = store.read(_LEDGER).join(
            version_keys, "match_id", "left_semi"
        )
        retractions = old_contributions.withColumns(
            {"balls": -col("balls"), "runs": -col("runs")}
        )
        additions = _aggregate_batter_matches(
            rows.delivery_rows(parsed.join(version_keys, list(LOAD_ORDER), "left_semi"))
        )
        batch = store.begin()
        deltas = (
            additions.unionByName(retractions)
            .groupBy("match_id", "batter")
            .agg(*measures.sum_columns("balls", "runs"))
        )
        changes = batch.write(_LEDGER, deltas).drop("match_id")
        batch.write(
            BATTER_TOTALS,
            _aggregate_batter_totals(store.read(BATTER_TOTALS).unionByName(changes)),
            replace=True,
        )
        batch.write_all({_VERSIONS: newer_versions}).commit()
    return store.read(BATTER_TOTALS)


def diff_batter_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return batters whose totals differ between two versions of the table. Missing totals default to 0."""
    old_totals = old.withColumnsRenamed({"balls": "old_balls", "runs": "old_runs"})
    new_totals = new.withColumnsRenamed({"balls": "new_balls", "runs": "new_runs"})
    return (
        old_totals.join(new_totals, "batter", "full")
        .fillna(0)
        .filter(
            (col("old_balls") != col("new_balls"))
            | (col("old_runs") != col("new_runs"))
        )
        .select("batter", "old_balls", "new_balls", "old_runs", "new_runs")
    )
