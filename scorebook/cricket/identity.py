"""Entity resolution for players, whom the tables identify only by inconsistently spelled names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    md5,
    min_by,
    struct,
    to_json,
    when,
    year,
)

from scorebook.functions import measures
from scorebook.functions.nested import record
from scorebook.functions.text import fold_case_and_accents, fold_spelling
from scorebook.operators.keyed import join_lookup
from scorebook.session import checkpoint


def most_common_spelling(spelling_col: str, count_col: str = "balls") -> Column:
    """Return the spelling with the highest ``count_col``, breaking ties by code point order."""
    return min_by(spelling_col, struct(-col(count_col), spelling_col))


def with_normalised_keys(
    df: DataFrame, normalise: Callable[[Column], Column], **keys: str
) -> DataFrame:
    """Add a normalised key column for each ``key=source_column`` pair.

    Each distinct value is normalised only once. ``df`` is read repeatedly, so it should be materialised.
    """
    source_df = df
    for key, column in keys.items():
        lookup = checkpoint(
            source_df.select(column).distinct().withColumn(key, normalise(col(column)))
        )
        df = join_lookup(df, lookup, [column])
    return df


def batter_totals_by_normalised_name(deliveries: DataFrame) -> DataFrame:
    """Aggregate batting totals by case- and accent-insensitive name, labelled with the most common spelling."""
    scores = checkpoint(
        deliveries.filter(col("batter").isNotNull())
        .groupBy("batter", "match_id")
        .agg(measures.balls(), measures.player_runs())
    )
    scores = with_normalised_keys(scores, fold_case_and_accents, name_key="batter")
    totals = (
        scores.groupBy("name_key", "batter")
        .agg(*measures.sum_columns("balls", "player_runs"))
        .groupBy("name_key")
        .agg(
            most_common_spelling("batter").alias("batter"),
            count("*").alias("spellings"),
            F.sum("player_runs").alias("total_runs"),
        )
    )
    appearances = scores.groupBy("name_key").agg(
        count_distinct("match_id").alias("matches_played")
    )
    return totals.join(appearances, "name_key")


def _get_player_appearances(deliveries: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per match, team and player name, with normalised name and team keys."""
    at_both_ends = col("batter").eqNullSafe(col("non_striker"))
    roles = array(
        record(name=col("batter"), team=col("batting_team"), doubled=at_both_ends),
        record(name=col("non_striker"), team=col("batting_team"), doubled=lit(False)),
        record(name=col("bowler"), team=col("bowling_team"), doubled=lit(False)),
    )
    appearances = checkpoint(
        deliveries.select("match_id", inline(roles))
        .filter(col("name").isNotNull())
        .groupBy("match_id", "team", "name")
        .agg(measures.balls(), count_if("doubled").alias("doubled"))
        .join(headers.select("match_id", "match_date"), "match_id", "left")
    )
    return with_normalised_keys(
        appearances, fold_spelling, name_key="name", team_key="team"
    )


def _find_ambiguous_names(appearances: DataFrame) -> DataFrame:
    """Return the names that appear for two or more teams in overlapping date ranges."""
    spells = (
        appearances.filter(col("team_key").isNotNull() & col("match_date").isNotNull())
        .groupBy("name_key", "team_key")
        .agg(F.min("match_date").alias("joined"), F.max("match_date").alias("left"))
    )
    # Grouping by start date limits each name's window partition to one row per day, regardless of data volume.
    starts = spells.groupBy("name_key", "joined").agg(
        F.max("left").alias("left"), count("*").alias("teams")
    )
    preceding_window = (
        Window.partitionBy("name_key")
        .orderBy("joined")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = (col("teams") > 1) | (
        col("joined") <= F.max("left").over(preceding_window)
    )
    return (
        starts.withColumn("contested", has_overlap)
        .filter("contested")
        .select("name_key", "contested")
        .distinct()
    )


def _assign_career_numbers(appearances: DataFrame, max_gap_years: int) -> DataFrame:
    """Sessionise the years of each name and scope into numbered careers. Undated matches go to the last career."""
    year_window = Window.partitionBy("name_key", "scope").orderBy(
        asc_nulls_last("year")
    )
    is_new_career = col("year") - lag("year").over(year_window) > max_gap_years
    years = (
        appearances.select("name_key", "scope", "year")
        .distinct()
        .withColumn("comes_back", is_new_career)
    )
    return years.select(
        "name_key",
        "scope",
        "year",
        count_if("comes_back").over(year_window).alias("career"),
    )


def resolve_players(
    deliveries: DataFrame,
    headers: DataFrame,
    max_gap_years: int = 12,
    placeholder_threshold: float = 0.05,
) -> DataFrame:
    """Return one row per match, team and raw name, with the resolved ``player_id`` and canonical spelling.

    Spellings that differ only in case, accents, spacing or punctuation are treated as the same name. Each name
    resolves to one player, who may change teams, with two exceptions: a name active at two teams at the same
    time resolves to a separate player per team, and a gap of more than ``max_gap_years`` starts a new player.

    ``is_placeholder`` flags a name recorded as both batter and non-striker on more than ``placeholder_threshold``
    of its balls. Such a name represents several people who cannot be distinguished in the data.
    """
    appearances = checkpoint(_get_player_appearances(deliveries, headers))
    scoped = checkpoint(
        join_lookup(
            appearances,
            checkpoint(_find_ambiguous_names(appearances)),
            ["name_key"],
            "left",
        ).withColumns(
            {
                "scope": when(col("contested"), col("team_key")),
                "year": year("match_date"),
            }
        )
    )
    join_keys = ["name_key", "scope", "year"]
    player_id = md5(to_json(struct("name_key", "scope", "career"))).alias("player_id")
    careers = checkpoint(
        _assign_career_numbers(scoped, max_gap_years).select(*join_keys, player_id)
    )
    resolved = join_lookup(scoped, careers, join_keys)
    players = checkpoint(
        resolved.groupBy("player_id", "name")
        .agg(*measures.sum_columns("balls", "doubled"))
        .groupBy("player_id")
        .agg(
            most_common_spelling("name").alias("player"),
            (F.sum("doubled") > placeholder_threshold * F.sum("balls")).alias(
                "is_placeholder"
            ),
        )
    )
    return join_lookup(resolved, players, ["player_id"]).select(
        "match_id",
        "team",
        "name",
        "player_id",
        "player",
        "is_placeholder",
        "match_date",
        "balls",
    )
