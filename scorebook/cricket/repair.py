"""Repair stored tables into a warehouse that satisfies all key and length constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    lit,
    when,
)

from scorebook import schemas
from scorebook.cricket import audit
from scorebook.cricket.warehouse import PER_MATCH, Warehouse
from scorebook.operators.frames import broadcast_if_small, union_all
from scorebook.operators.keyed import join_lookup
from scorebook.session import checkpoint
from scorebook.sources.tables import staged

QUARANTINED_MATCHES = "set_aside_matches"
ORPHAN, LENGTH, KEPT = "orphan", "length", "kept"


def repair_warehouse(tables: Mapping[str, DataFrame], output: str) -> Warehouse:
    """Write a repaired copy of the four tables as a new warehouse, committing only if it passes the audit.

    Duplicate deliveries from reloads are dropped, innings are rebuilt with their first delivery's id, and missing
    teams are added. A match with no header or with overlong text cannot be repaired. Its stored rows, and any
    overlong team names, are quarantined in the ``set_aside_<table>`` tables with a ``reason``.
    """
    headers = tables["match_headers"]
    is_overlong_team = audit.has_overlong_text("teams")
    with staged(
        audit.drop_reloaded_copies(tables["deliveries"]), "repaired-deliveries"
    ) as deliveries:
        rebuilt_innings = audit.rebuild_innings(deliveries, F.min("id").alias("id"))
        innings = checkpoint(
            rebuilt_innings.select(
                [col(field.name).try_cast(field.dataType) for field in schemas.INNINGS]
            )
        )
        cleaned_tables = {
            "match_headers": headers,
            "innings": innings,
            "deliveries": deliveries,
        }
        unrepairable = checkpoint(_find_unrepairable_matches(tables, cleaned_tables))
        quarantine_reasons = broadcast_if_small(unrepairable)

        valid_tables = {
            name: df.join(quarantine_reasons, "match_id", "left_anti")
            for name, df in cleaned_tables.items()
        }
        referenced_teams = _resolve_team_names(valid_tables).select("team_name")
        valid_tables["teams"] = (
            tables["teams"]
            .filter(~is_overlong_team)
            .unionByName(referenced_teams)
            .distinct()
        )
        quarantine_tables = {
            f"set_aside_{name}": tables[name].join(quarantine_reasons, "match_id")
            for name in PER_MATCH
        }
        quarantine_tables["set_aside_teams"] = (
            tables["teams"].filter(is_overlong_team).withColumn("reason", lit(LENGTH))
        )

        repaired = Warehouse(headers.sparkSession, output)
        repaired.adopt(
            valid_tables,
            records={**quarantine_tables, QUARANTINED_MATCHES: unrepairable},
            verify=_validate_integrity,
        )
    return repaired


def build_repair_report(
    tables: Mapping[str, DataFrame], repaired: Warehouse
) -> DataFrame:
    """Report each source match's ``status``, post-repair row and run totals, removed deliveries and new teams."""

    def aggregate_by_match(
        df: DataFrame, count_alias: str, *aggregates: Column
    ) -> DataFrame:
        return df.groupBy("match_id").agg(count("*").alias(count_alias), *aggregates)

    repaired_tables = repaired.tables()
    added_teams = checkpoint(
        repaired_tables["teams"].join(tables["teams"], "team_name", "left_anti")
    )
    statuses = repaired.store.read(QUARANTINED_MATCHES).withColumnRenamed(
        "reason", "status"
    )
    report = statuses.unionByName(
        repaired_tables["match_headers"].select("match_id", lit(KEPT).alias("status"))
    )
    for metrics in (
        aggregate_by_match(
            repaired_tables["innings"],
            "innings_rows",
            F.sum("runs").alias("innings_runs"),
        ),
        aggregate_by_match(
            repaired_tables["deliveries"],
            "delivery_rows",
            F.sum("runs_total").alias("delivery_runs"),
        ),
        aggregate_by_match(tables["deliveries"], "removed_deliveries"),
        aggregate_by_match(
            join_lookup(
                _resolve_team_names(repaired_tables), added_teams, ["team_name"]
            ).distinct(),
            "new_teams",
        ),
    ):
        report = report.join(metrics, "match_id", "left")
    return report.fillna(0).withColumn(
        "removed_deliveries", col("removed_deliveries") - col("delivery_rows")
    )


def _find_unrepairable_matches(
    source_tables: Mapping[str, DataFrame], cleaned_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each ``match_id`` that cannot be repaired, with the first applicable ``reason``."""

    def flag_rows(df: DataFrame, table_name: str, is_too_long: Column) -> DataFrame:
        return df.select(
            "match_id",
            lit(table_name == "match_headers").alias("is_header"),
            is_too_long.alias("too_long"),
        )

    flagged_dfs = [
        flag_rows(df, name, audit.has_overlong_text(name))
        for name, df in cleaned_tables.items()
    ]
    reason = when(~bool_or("is_header"), ORPHAN).when(bool_or("too_long"), LENGTH)
    matches = union_all(
        [*flagged_dfs, flag_rows(source_tables["innings"], "innings", lit(False))]
    ).groupBy("match_id")
    return matches.agg(reason.alias("reason")).filter(col("reason").isNotNull())


def _resolve_team_names(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``match_id`` and ``team_name`` of every non-null foreign key to the teams table."""

    def extract_team_names(table_name: str) -> DataFrame:
        columns = [
            column
            for column, parent in schemas.FOREIGN_KEYS[table_name].items()
            if parent == "teams"
        ]
        return tables[table_name].select(
            "match_id", explode(array_compact(array(*columns))).alias("team_name")
        )

    return extract_team_names("match_headers").unionByName(
        extract_team_names("innings")
    )


def _validate_integrity(tables: Mapping[str, DataFrame]) -> None:
    if violation := audit.integrity_violations(tables).first():
        raise RuntimeError(
            f"the repaired tables still break a rule, and were not published: {violation}"
        )
