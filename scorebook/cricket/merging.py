"""Upsert parsed documents into stored tables.

For each match, the latest accepted document by ``LOAD_ORDER`` replaces all of the match's rows.
New innings and delivery ids are consecutive, follow that order, and start above the stored ids.
The ``matching`` parameter controls how match ids and team names are compared; original spellings are preserved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from scorebook import schemas
from scorebook.cricket import rows
from scorebook.functions.nested import record
from scorebook.operators.frames import broadcast_if_small
from scorebook.operators.keyed import latest_per_key
from scorebook.operators.matching import EXACT, Matching
from scorebook.operators.ordering import running_totals
from scorebook.session import checkpoint

# Composite key of a document, also used as the sort order for versions of a match.
LOAD_ORDER = ("published_at", "file_id", "path")


def _latest_per_match(versions: DataFrame, matching: Matching) -> DataFrame:
    return latest_per_key(
        versions.withColumn("_key", matching.key("match_id")), ["_key"], LOAD_ORDER
    ).drop("_key")


def get_latest_headers(parsed: DataFrame, matching: Matching = EXACT) -> DataFrame:
    """Return the header of the latest accepted document for each match."""
    return _latest_per_match(rows.header_rows(parsed, *LOAD_ORDER), matching).drop(
        *LOAD_ORDER
    )


def get_latest_versions(parsed: DataFrame, matching: Matching = EXACT) -> DataFrame:
    """Return the key and row counts of each match's latest accepted document. Only these columns are shuffled."""
    versions = rows.accepted(parsed).select(
        "header.match_id", *LOAD_ORDER, "innings_rows", "delivery_rows"
    )
    return _latest_per_match(versions, matching)


def filter_newer_versions(
    versions: DataFrame, stored: DataFrame, matching: Matching = EXACT
) -> DataFrame:
    """Keep versions that are new or newer than the ``stored`` version, flagging the latter as ``replaced``.

    A stored match with no source document is treated as older than any version.
    """
    latest_stored = matching.group(
        stored, "match_id", F.max(struct(*LOAD_ORDER)).alias("held")
    )
    return (
        matching.join(versions, latest_stored, "match_id", "left")
        .withColumn("replaced", col("held").isNotNull())
        .filter(~col("replaced") | (struct(*LOAD_ORDER) > col("held")))
        .drop("held")
    )


def get_max_id(df: DataFrame) -> int:
    """Return the maximum ``id``, or 0 if the DataFrame is empty."""
    return df.agg(coalesce(F.max("id"), lit(0))).first()[0]


def allocate_id_ranges(
    versions: DataFrame, last_innings_id: int = 0, last_delivery_id: int = 0
) -> DataFrame:
    """Allocate id ranges to each document, starting at ``innings_base + 1`` and ``delivery_base + 1``.

    Only documents are sorted. Rows are numbered within each document, which avoids a global sort of deliveries.
    """
    innings_count = col("innings_rows")
    delivery_count = col("delivery_rows")
    range_ends = running_totals(
        versions,
        LOAD_ORDER,
        {"innings_end": innings_count, "delivery_end": delivery_count},
    )
    base_columns = {
        "innings_base": col("innings_end") - innings_count + last_innings_id,
        "delivery_base": col("delivery_end") - delivery_count + last_delivery_id,
    }
    return checkpoint(
        range_ends.withColumns(base_columns).drop("innings_end", "delivery_end")
    )


def join_id_ranges(parsed: DataFrame, versions: DataFrame) -> DataFrame:
    """Inner-join parsed documents to their id ranges from :func:`allocate_id_ranges`.

    If the ranges are too large to broadcast, the join shuffles on the document key, which has no skew.
    """
    id_ranges = versions.select(*LOAD_ORDER, "innings_base", "delivery_base")
    return parsed.join(broadcast_if_small(id_ranges), list(LOAD_ORDER))


def build_innings_rows(documents: DataFrame) -> DataFrame:
    """Build warehouse innings rows from the output of :func:`join_id_ranges`."""
    new_id = col("innings_base") + col("row_no")
    return (
        rows.innings_rows(documents, "innings_base")
        .withColumn("id", new_id)
        .select(*schemas.INNINGS.names)
    )


def build_delivery_rows(documents: DataFrame) -> DataFrame:
    """Build warehouse delivery rows from the output of :func:`join_id_ranges`."""
    new_id = col("delivery_base") + col("row_no")
    return (
        rows.delivery_rows(documents, "delivery_base")
        .withColumn("id", new_id)
        .select(*schemas.DELIVERIES.names)
    )


def new_teams(
    parsed: DataFrame, teams: DataFrame, matching: Matching = EXACT
) -> DataFrame:
    """Return the non-empty team names in accepted document headers that are missing from ``teams``."""
    team_names = rows.header_rows(parsed).select(
        explode(array(*schemas.HEADER_TEAM_COLUMNS)).alias("team_name")
    )
    candidates = matching.group(team_names.filter(col("team_name") != ""), "team_name")
    return matching.join(candidates, teams, "team_name", "left_anti")


def merge_teams(
    teams: DataFrame, parsed: DataFrame, matching: Matching = EXACT
) -> DataFrame:
    """Union the stored teams with new teams from the documents, flagging the latter as ``is_new``."""
    added_teams = new_teams(parsed, teams, matching).withColumn("is_new", lit(True))
    return teams.withColumn("is_new", lit(False)).unionByName(added_teams)


def _join_old_and_new_headers(
    headers: DataFrame, parsed: DataFrame, how: str, matching: Matching = EXACT
) -> DataFrame:
    def to_keyed_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            matching.key("match_id").alias("_key"),
            struct(*schemas.MATCH_HEADERS.names).alias(name),
        )

    return to_keyed_struct(headers, "old").join(
        to_keyed_struct(get_latest_headers(parsed, matching), "new"), "_key", how
    )


def merge_headers(
    headers: DataFrame, parsed: DataFrame, matching: Matching = EXACT
) -> DataFrame:
    """Return the upserted match headers with each row's ``action``: kept, replaced or inserted."""
    action = (
        when(col("new").isNull(), "kept")
        .when(col("old").isNull(), "inserted")
        .otherwise("replaced")
    )
    merged = _join_old_and_new_headers(headers, parsed, "full", matching).withColumn(
        "header", coalesce("new", "old")
    )
    return merged.select("header.*", action.alias("action"))


def diff_headers(headers: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return one row per stored header field the merge would change, with old and new values as strings."""
    fields = [
        record(
            column_name=lit(name),
            old_value=col(f"old.{name}").cast("string"),
            new_value=col(f"new.{name}").cast("string"),
        )
        for name in schemas.MATCH_HEADERS.names[1:]
    ]
    comparisons = _join_old_and_new_headers(headers, parsed, "inner").select(
        "old.match_id", inline(array(*fields))
    )
    return comparisons.filter(~col("old_value").eqNullSafe(col("new_value")))


def _replace_matches(
    stored: DataFrame, versions: DataFrame, new_rows: DataFrame
) -> DataFrame:
    unchanged_rows = stored.join(
        broadcast_if_small(versions.select("match_id")), "match_id", "left_anti"
    )
    return unchanged_rows.unionByName(new_rows).select(*stored.columns)


def merge_innings(innings: DataFrame, parsed: DataFrame, last_id: int) -> DataFrame:
    """Return the merged innings table. ``parsed`` is read twice, so stage it first."""
    versions = allocate_id_ranges(get_latest_versions(parsed), last_innings_id=last_id)
    return _replace_matches(
        innings, versions, build_innings_rows(join_id_ranges(parsed, versions))
    )


def merge_deliveries(
    deliveries: DataFrame, parsed: DataFrame, last_id: int
) -> DataFrame:
    """Return the merged deliveries table. ``parsed`` is read twice, so stage it first."""
    versions = allocate_id_ranges(get_latest_versions(parsed), last_delivery_id=last_id)
    return _replace_matches(
        deliveries, versions, build_delivery_rows(join_id_ranges(parsed, versions))
    )
