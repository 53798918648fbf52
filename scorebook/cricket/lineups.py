"""Team sheet analysis: player identity resolution, transfers between teams and lineup changes.

Sheets list names only. Player and team names are normalised to ignore case, accents, spacing and punctuation. A *spell*
is the date range from a name's first dated sheet at a team to its last. Overlapping spells belong to different players
with the same name. Two spells are linked as a transfer if they are mutually nearest in time and the gap is short.

Sheets are deduplicated, and null or blank names are dropped. Placeholder names are not resolved to a player.
Each name's spells are aggregated per day before sorting, so even the most common name contributes at most one row per
calendar day to a task, and spells are never compared pairwise.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    md5,
    nullif,
    posexplode,
    struct,
    to_json,
    when,
)

from scorebook.cricket.identity import most_common_spelling, with_normalised_keys
from scorebook.functions.nested import record
from scorebook.functions.text import fold_spelling
from scorebook.operators.keyed import join_lookup
from scorebook.operators.ordering import running_totals
from scorebook.sources.tables import materialize_to_scratch, staged, successive_tables

# Normalised forms of the names that scorers enter for an unknown player.
PLACEHOLDER_NAMES = ("a n other", "an other")
MAX_GAP_DAYS = 3 * 365

_SHEET_COLUMNS = ["sheet_id", "match_id", "match_date", "team"]
_SPELL_KEYS = ["name_key", "team_key"]


class Lineups:
    """Analyses of a DataFrame with the ``schemas.TEAM_SHEETS`` schema. Shared intermediate results are computed once."""

    def __init__(
        self,
        sheets: DataFrame,
        max_gap_days: int = MAX_GAP_DAYS,
        placeholders: Sequence[str] = PLACEHOLDER_NAMES,
    ):
        self._max_gap_days = max_gap_days
        with staged(
            sheets.select(*_SHEET_COLUMNS, "players").distinct(), "distinct-sheets"
        ) as deduplicated:
            keyed = with_normalised_keys(
                deduplicated,
                lambda team: nullif(fold_spelling(team), lit("")),
                team_key="team",
            )
            self._sheets = materialize_to_scratch(keyed, "sheets")
        exploded = self._sheets.select(
            *_SHEET_COLUMNS, "team_key", posexplode("players").alias("place", "name")
        )
        entries = with_normalised_keys(exploded, fold_spelling, name_key="name").filter(
            col("name_key") != ""
        )
        derived_columns = {
            "place": col("place") + 1,
            "is_placeholder": col("name_key").isin(list(placeholders)),
        }
        self._entries = materialize_to_scratch(
            entries.withColumns(derived_columns), "sheet-entries"
        )
        self._known = self._entries.filter(~col("is_placeholder"))

    def identities(self) -> DataFrame:
        """Return one row per sheet and ``place``, with the resolved ``player_id`` and canonical spelling.

        Both are null for placeholders, and for names that match several players on a sheet with no team.
        """
        resolved = join_lookup(self._entries, self._bearers, _SPELL_KEYS, "left")
        return resolved.select(
            *_SHEET_COLUMNS, "place", "name", "player_id", "player", "is_placeholder"
        )

    def transfers(self) -> DataFrame:
        """Return one row per transfer. Confidence drops as ``n_namesakes``, the active same-name players, rises."""
        spelling_counts = self._sheets.groupBy("team_key", "team").count()
        teams = materialize_to_scratch(
            spelling_counts.groupBy("team_key").agg(
                most_common_spelling("team", "count").alias("team")
            ),
            "team-names",
        )
        moves = self._moves.join(self._bearers, _SPELL_KEYS)
        for key, name in (("from_key", "from_team"), ("team_key", "to_team")):
            moves = join_lookup(moves, teams.toDF(key, name), [key])
        return moves.select(
            "player_id",
            "player",
            "from_team",
            "to_team",
            "left_on",
            "joined_on",
            "n_namesakes",
        )

    def changes(self) -> DataFrame:
        """Count the distinct players on each sheet with a team and date, and compare with the team's previous sheet.

        Sheets are ordered by date, then id. ``n_kept`` counts players also on the previous sheet, ``n_debuts`` those on
        no earlier sheet, and ``n_recalled`` the rest. ``n_dropped`` counts players on the previous sheet but not this one.
        """
        dated = self._sheets.drop("players").dropna(subset=["team_key", "match_date"])
        numbered = running_totals(
            dated, ["match_date", "sheet_id"], {"sheet_no": lit(1)}, ["team_key"]
        )
        numbered = materialize_to_scratch(numbered, "numbered-sheets")
        sheet_keys = ["team_key", "sheet_no"]
        selections = self._known.join(
            numbered.select("sheet_id", "sheet_no"), "sheet_id"
        ).select(*_SPELL_KEYS, "sheet_no")

        sheet_no = col("sheet_no")
        on_current = col("is_on")
        on_previous = col("was_on")
        current_and_next = array(
            *[
                record(sheet_no=sheet_no + offset, is_on=lit(not offset))
                for offset in (0, 1)
            ]
        )
        count_conditions = {
            "n_players": on_current,
            "n_kept": on_current & on_previous,
            "n_dropped": ~on_current,
        }
        turnover = (
            selections.select(*_SPELL_KEYS, inline(current_and_next))
            .groupBy(*sheet_keys, "name_key")
            .agg(
                bool_or(on_current).alias("is_on"), bool_or(~on_current).alias("was_on")
            )
            .groupBy(*sheet_keys)
            .agg(
                *[
                    count_if(condition).alias(name)
                    for name, condition in count_conditions.items()
                ]
            )
        )
        first_selections = selections.groupBy(*_SPELL_KEYS).agg(
            F.min(sheet_no).alias("sheet_no")
        )
        debuts = first_selections.groupBy(*sheet_keys).agg(count("*").alias("n_debuts"))
        n_recalled = (col("n_players") - col("n_kept") - col("n_debuts")).alias(
            "n_recalled"
        )
        joined = (
            numbered.join(turnover, sheet_keys, "left")
            .join(debuts, sheet_keys, "left")
            .fillna(0, [*count_conditions, "n_debuts"])
        )
        return joined.select(
            *_SHEET_COLUMNS,
            "sheet_no",
            "n_players",
            "n_kept",
            "n_debuts",
            n_recalled,
            "n_dropped",
        )

    @cached_property
    def _spells(self) -> DataFrame:
        date_bounds = [
            F.min("match_date").alias("first_day"),
            F.max("match_date").alias("last_day"),
        ]
        return materialize_to_scratch(
            self._known.groupBy(*_SPELL_KEYS).agg(*date_bounds), "spells"
        )

    @cached_property
    def _moves(self) -> DataFrame:
        return materialize_to_scratch(
            _link_spells(self._spells.dropna(), self._max_gap_days), "moves"
        )

    @cached_property
    def _bearers(self) -> DataFrame:
        """Map each spell to its ``player_id`` and ``player``. The id is a hash of the name and the career's first team."""
        first_team = coalesce("first_key", "team_key").alias("first_team")
        careers = self._spells.join(
            _resolve_first_teams(self._moves), _SPELL_KEYS, "left"
        )
        careers = careers.select(
            *_SPELL_KEYS,
            md5(to_json(struct("name_key", first_team))).alias("player_id"),
        )
        with_team = careers.filter(isnotnull("team_key"))
        id_bounds = with_team.groupBy("name_key").agg(
            F.min("player_id").alias("one"), F.max("player_id").alias("other")
        )
        without_team = (
            careers.filter(isnull("team_key"))
            .join(id_bounds, "name_key", "left")
            .filter(col("one").eqNullSafe(col("other")))
            .select(*_SPELL_KEYS, coalesce("one", "player_id"))
        )
        with staged(with_team.union(without_team), "player-ids") as player_ids:
            spelling_counts = (
                join_lookup(self._known, player_ids, _SPELL_KEYS)
                .groupBy("player_id", "name")
                .count()
            )
            players = spelling_counts.groupBy("player_id").agg(
                most_common_spelling("name", "count").alias("player")
            )
            return materialize_to_scratch(
                player_ids.join(players, "player_id"), "bearers"
            )


def _link_spells(spells: DataFrame, max_gap_days: int) -> DataFrame:
    """Link spells to their predecessor at ``from_key``. A name's spells with tied start or end dates are not linked."""

    def team_if_unique(condition: Column) -> Column:
        return when(count_if(condition) == 1, F.max(when(condition, col("team_key"))))

    events = array(
        *[
            record(day=col(bound), joins=lit(bound == "first_day"))
            for bound in ("first_day", "last_day")
        ]
    )
    is_start = col("joins")
    day_window = Window.partitionBy("name_key").orderBy("day")
    daily_events = (
        spells.select(*_SPELL_KEYS, inline(events))
        .groupBy("name_key", "day")
        .agg(
            team_if_unique(is_start).alias("team_key"),
            team_if_unique(~is_start).alias("left_key"),
            (count_if(is_start) - count_if(~is_start)).alias("growth"),
        )
    )
    return daily_events.select(
        *_SPELL_KEYS,
        lag("left_key").over(day_window).alias("from_key"),
        lag("day").over(day_window).alias("left_on"),
        col("day").alias("joined_on"),
        (F.sum("growth").over(day_window) - col("growth")).alias("n_namesakes"),
    ).filter(
        isnotnull("team_key")
        & isnotnull("from_key")
        & (datediff("joined_on", "left_on") <= max_gap_days)
    )


def _resolve_first_teams(moves: DataFrame) -> DataFrame:
    """Resolve each transfer chain to its first team, ``first_key``, by pointer jumping (doubling the hops each pass)."""
    chains = moves.select(*_SPELL_KEYS, col("from_key").alias("first_key"))
    with successive_tables(moves.sparkSession, "chains") as materialize_iteration:
        while True:
            ancestors = chains.toDF("name_key", "first_key", "further")
            joined = materialize_iteration(
                chains.join(ancestors, ["name_key", "first_key"], "left")
            )
            chains = joined.select(
                *_SPELL_KEYS, coalesce("further", "first_key").alias("first_key")
            )
            if joined.filter(isnotnull("further")).isEmpty():
                return materialize_to_scratch(chains, "first-teams")
