"""Streaming aggregates over the deliveries feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from scorebook.cricket.dashboard import evaluate_measures
from scorebook.functions import measures
from scorebook.operators.keyed import latest_per_key
from scorebook.sources.store import BATCH_NO, Store
from scorebook.streaming.feeds import deduplicate_stream, store_sink

FORMAT_KPIS = "format_kpis"
BATTER_TOTALS = "batter_totals"

_KPIS = ("balls", "total_runs", "total_wickets", "total_sixes", "total_fours")
_BATTER_METRICS = ("balls", "total_runs", "fours", "sixes", "matches_played")


def _build_metrics_schema(key: str, metrics: tuple[str, ...]) -> str:
    return ", ".join([f"{key} STRING", *[f"{name} BIGINT" for name in metrics]])


def track_format_kpis(
    feed: DataFrame, headers: DataFrame, output: str
) -> DataStreamWriter:
    """Maintain the dashboard KPIs per format in ``format_kpis``. Matches without a header have a null format.

    A streaming aggregation would have to join every ball to its header. Instead, each micro-batch is
    pre-aggregated per match and then added to the totals from the previous commit.
    """
    store = Store(feed.sparkSession, output)

    def merge_batch(deliveries: DataFrame, batch_name: str) -> None:
        batch_kpis = evaluate_measures(deliveries, headers, ["match_type"]).select(
            "match_type", *_KPIS
        )
        totals = (
            batch_kpis.unionByName(format_kpis(store))
            .groupBy("match_type")
            .agg(*measures.sum_columns(*_KPIS))
        )
        store.begin(batch_name).write_all({FORMAT_KPIS: totals}, replace=True).commit()

    return store_sink(
        feed.select("match_id", "runs_batter", "runs_total", "wicket_kind"),
        store,
        merge_batch,
    )


def format_kpis(store: Store) -> DataFrame:
    """Read the latest KPIs committed by :func:`track_format_kpis`."""
    return store.read(FORMAT_KPIS, _build_metrics_schema("match_type", _KPIS))


def track_batter_totals(
    feed: DataFrame, output: str, rewrite_every: int = 50
) -> DataStreamWriter:
    """Maintain ``batter_totals``. Each micro-batch appends updated totals for only the batters it contains.

    Every ``rewrite_every`` batches the table is compacted instead, which bounds the merge-on-read cost.
    Streaming aggregations do not support distinct counts, so the deliveries are unioned with one row per
    distinct (batter, match) pair. Those pairs are kept in the deduplication state.
    """
    balls = feed.select("batter", "runs_batter", lit(True).alias("is_ball"))
    dedup_keys = ["batter", "match_id"]
    appearances = deduplicate_stream(feed.select(dedup_keys), dedup_keys).select(
        "batter", lit(False).alias("is_ball")
    )
    totals = (
        balls.unionByName(appearances, allowMissingColumns=True)
        .groupBy("batter")
        .agg(
            count_if("is_ball").alias("balls"),
            measures.player_runs().alias("total_runs"),
            measures.total_fours().alias("fours"),
            measures.total_sixes().alias("sixes"),
            count_if(~col("is_ball")).alias("matches_played"),
        )
    )
    store = Store(feed.sparkSession, output)

    def upsert_batch(updates: DataFrame, batch_name: str) -> None:
        is_rewrite = (store.n_batches + 1) % rewrite_every == 0
        if is_rewrite:
            existing = batter_totals(store).withColumn("is_new", lit(False))
            combined = existing.unionByName(updates.withColumn("is_new", lit(True)))
            updates = latest_per_key(combined, ["batter"], ["is_new"]).drop("is_new")
        store.begin(batch_name).write_all(
            {BATTER_TOTALS: updates}, replace=is_rewrite
        ).commit()

    return store_sink(totals, store, upsert_batch, mode="update")


def batter_totals(store: Store) -> DataFrame:
    """Read the latest totals written by :func:`track_batter_totals` for each batter."""
    if not store.has_table(BATTER_TOTALS):
        return store.read(
            BATTER_TOTALS, _build_metrics_schema("batter", _BATTER_METRICS)
        )
    return latest_per_key(
        store.read_with_batch_no(BATTER_TOTALS), ["batter"], [BATCH_NO]
    ).drop(BATCH_NO)
