"""Build batting and bowling scorecards for each innings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, row_number, struct, when

from scorebook.functions import measures
from scorebook.functions.nested import record

_INNINGS_KEYS = ("match_id", "inning_number")
_ROLES = ("batter", "non_striker", "player_out", "bowler")
_STAT_COLUMNS = ("balls", "runs", "fours", "sixes", "wickets")


def build_scorecards(deliveries: DataFrame) -> DataFrame:
    """Return one row per innings, ``card`` and ``player``, ranked by first appearance in ``id`` order.

    The batting card includes every batter, non-striker and dismissed player, with ``how_out`` and ``out_bowler``
    from their last dismissal. Deliveries are pre-aggregated by the players involved to avoid sorting a full innings.
    """
    partial_totals = deliveries.groupBy(*_INNINGS_KEYS, *_ROLES, "wicket_kind").agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        *[measure() for measure in measures.ADDITIVE_MEASURES.values()],
    )

    def build_entry(card: str, role: str, **stat_sources: str) -> Column:
        return record(
            card=lit(card),
            player=col(role),
            appeared=record(id=col("first_id"), role=lit(_ROLES.index(role))),
            dismissal=when(
                lit(role == "player_out"), struct("last_id", "wicket_kind", "bowler")
            ),
            **{
                name: col(stat_sources[name]) if name in stat_sources else lit(0)
                for name in _STAT_COLUMNS
            },
        )

    common_stats = {"balls": "balls", "fours": "total_fours", "sixes": "total_sixes"}
    entries = array(
        build_entry("batting", "batter", runs="player_runs", **common_stats),
        build_entry("batting", "non_striker"),
        build_entry("batting", "player_out", wickets="balls"),
        build_entry(
            "bowling",
            "bowler",
            runs="total_runs",
            wickets="total_wickets",
            **common_stats,
        ),
    )
    position = row_number().over(
        Window.partitionBy(*_INNINGS_KEYS, "card").orderBy("appeared")
    )
    return (
        partial_totals.select(*_INNINGS_KEYS, inline(entries))
        .filter(col("player").isNotNull())
        .groupBy(*_INNINGS_KEYS, "card", "player")
        .agg(
            F.min("appeared").alias("appeared"),
            F.max("dismissal").alias("dismissal"),
            *measures.sum_columns(*_STAT_COLUMNS),
        )
        .select(
            *_INNINGS_KEYS,
            "card",
            "player",
            position.alias("place"),
            *_STAT_COLUMNS,
            col("dismissal.wicket_kind").alias("how_out"),
            col("dismissal.bowler").alias("out_bowler"),
        )
    )
