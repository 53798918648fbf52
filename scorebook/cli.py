"""Load and analyse cricket matches, and train and serve premium models."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from scorebook import schemas
from scorebook.cricket import audit, enforced, landing, lineups, loading, publishing
from scorebook.cricket.buckets import publish_bucketed_tables
from scorebook.cricket.catalog import publish_to_catalog
from scorebook.cricket.compaction import compact_warehouse
from scorebook.cricket.documents import parse_documents
from scorebook.cricket.export import export_warehouse
from scorebook.cricket.forecast import forecast_held_out
from scorebook.cricket.indexes import KEYS, DeliveryIndexes
from scorebook.cricket.repair import build_repair_report, repair_warehouse
from scorebook.cricket.warehouse import REJECTS, Warehouse
from scorebook.operators.frames import create_small_df, repartition_if_underparallelized
from scorebook.operators.matching import Matching
from scorebook.plans import named_queries
from scorebook.premium import quotes, training, tuning
from scorebook.premium.explanation import (
    compute_permutation_importance,
    compute_segment_errors,
)
from scorebook.premium.export import export_model, learned_values
from scorebook.premium.model import PremiumModel
from scorebook.premium.policies import (
    clean_policies,
    split_train_validation,
    with_split,
)
from scorebook.premium.profiling import infer_export_schema
from scorebook.premium.registry import Registry
from scorebook.session import build_session
from scorebook.sources.archives import LANDED_CONTENT_BYTES, unpack_archive_folder
from scorebook.sources.database import Database
from scorebook.sources.folders import read_document_folder
from scorebook.sources.store import Store
from scorebook.sources.tables import staged, write_table


def _select_rejects(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(REJECTS).select("file_id", "path", "reason", "detail")


def _create_jdbc_database(spark: SparkSession, connection: str) -> Database:
    options = json.loads(Path(connection).read_text(encoding="utf-8"))
    return Database(spark, options.pop("url"), options)


def land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep the untouched bytes of every document in a folder of ZIP archives, and list what the store holds."""
    store = Store(spark, args.store)
    landing.land_files(
        store,
        unpack_archive_folder(
            spark, args.folder, max_content_bytes=LANDED_CONTENT_BYTES
        ),
    )
    return landing.list_landed_files(store)


def load_archives(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of ZIP archives into a warehouse, and show the rejected documents."""
    return _select_rejects(
        loading.load_archive_folder(
            spark, args.folder, args.warehouse, args.sample, args.matching
        )
    )


def load_documents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of JSON documents into a warehouse, and show the rejected ones."""
    warehouse = Warehouse(spark, args.warehouse, args.matching)
    loading.load_documents(warehouse, read_document_folder(spark, args.folder))
    return _select_rejects(warehouse)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a warehouse's reports and dashboard datasets."""
    publishing.publish_all(Warehouse.existing(spark, args.warehouse), args.output)


def workflow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of ZIP archives and publish all results, and show the rejected documents."""
    return _select_rejects(
        publishing.load_and_publish(
            unpack_archive_folder(spark, args.folder), args.output
        )
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over a warehouse's teams, matches, innings and deliveries."""
    Warehouse.existing(spark, args.warehouse).create_views()
    return spark.sql(args.statement)


def check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the breaches of a warehouse's keys and text limits."""
    return audit.integrity_violations(
        Warehouse.existing(spark, args.warehouse).tables()
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a warehouse's tables without the rows of replaced matches, and log the folders that are left over."""
    compact_warehouse(spark, args.warehouse)


def repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a copy of a warehouse that keeps every key and text limit, and show what became of each match."""
    tables = Warehouse.existing(spark, args.warehouse).tables()
    return build_repair_report(tables, repair_warehouse(tables, args.output))


def catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a warehouse under lasting names in a database of the session's catalog."""
    publish_to_catalog(
        Warehouse.existing(spark, args.warehouse).tables(), args.database, args.location
    )


def buckets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a warehouse as catalog tables in buckets by match, which sum and join per match without a shuffle."""
    publish_bucketed_tables(
        Warehouse.existing(spark, args.warehouse).tables(),
        args.database,
        args.location,
        args.count,
    )


def index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index a warehouse's deliveries by match and innings, by batter and by bowler."""
    DeliveryIndexes.build(
        Warehouse.existing(spark, args.warehouse).table("deliveries"), args.indexes
    )


def lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the deliveries of a match, an innings, a batter or a bowler."""
    key = [args.key] if args.innings is None else [args.key, args.innings]
    return DeliveryIndexes(spark, args.indexes).lookup(args.index, *key)


def export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a warehouse to a database. The connection is a JSON file of JDBC options: url, user and so on."""
    tables = Warehouse.existing(spark, args.warehouse).tables()
    return export_warehouse(
        tables, _create_jdbc_database(spark, args.connection), args.output
    )


def load_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a warehouse and a folder of JSON documents into a database that enforces the keys, and list those."""
    tables = Warehouse.existing(spark, args.warehouse).tables()
    database = _create_jdbc_database(spark, args.connection)
    with staged(
        parse_documents(
            repartition_if_underparallelized(read_document_folder(spark, args.folder))
        ),
        "parsed-documents",
    ) as parsed:
        enforced.load_database(database, tables, parsed, args.output)
    return enforced.describe_keys(database)


def forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and save a model of innings totals, and show its forecasts for the matches that were held out."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    return forecast_held_out(
        warehouse.table("deliveries"), warehouse.table("match_headers"), args.model
    )


def sheets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the identities, transfers and changes in a Parquet table of team sheets, and show the transfers."""
    found = lineups.Lineups(
        spark.read.schema(schemas.TEAM_SHEETS).parquet(args.sheets), args.max_gap_days
    )
    store = Store(spark, args.output)
    tables = {
        "identities": found.identities(),
        "transfers": found.transfers(),
        "changes": found.changes(),
    }
    store.begin().write_all(tables, replace=True).commit()
    return store.read("transfers")


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and compare the premium models on a folder of CSV exports, and promote the best. A rerun resumes."""
    schema = (
        infer_export_schema(spark, args.folder)
        if args.infer_schema
        else schemas.POLICIES
    )
    return training.train_from_exports(spark, args.folder, args.output, schema)


def tune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search a model's settings on a Parquet table of policies. The grid is JSON, such as {"max_depth": [4, 8]}."""
    grid = tuning.build_param_grid(**json.loads(args.grid))
    with staged(
        clean_policies(spark.read.parquet(args.policies)), "cleaned-policies"
    ) as rows:
        ranked = tuning.tune(rows, training.CANDIDATES[args.model], grid, args.output)
    listed = [one._asdict() | {"settings": json.dumps(one.settings)} for one in ranked]
    return create_small_df(
        spark,
        listed,
        "settings STRING, rmse_cv DOUBLE, validation_rmse DOUBLE, folder STRING",
    )


def save_model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit a model to a Parquet table of policies, save it as a PipelineModel, and show what it has learned."""
    with staged(
        with_split(clean_policies(spark.read.parquet(args.policies))), "split-policies"
    ) as rows:
        export_model(
            *split_train_validation(rows), training.CANDIDATES[args.model], args.output
        )
    return learned_values(PremiumModel.load(spark, args.output))


def explain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a saved model's errors by segment of the validation policies, and write and show its inputs' importance."""
    model = PremiumModel.load(spark, args.model)
    _, validation = split_train_validation(
        with_split(clean_policies(spark.read.parquet(args.policies)))
    )
    write_table(compute_segment_errors(model, validation), f"{args.output}/segments")
    return write_table(
        compute_permutation_importance(model, validation), f"{args.output}/importance"
    ).orderBy("place")


def price(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Price a Parquet table of quote requests with a registry's production model."""
    model = Registry(spark, args.registry).load_production_model(training.EXPERIMENT)
    return quotes.publish_prices(spark.read.parquet(args.requests), model, args.output)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a folder of Parquet tables."""
    return named_queries()[args.name](spark, args.tables)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scorebook", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new Parquet table"
    )
    parser.add_argument(
        "--matching",
        type=Matching,
        choices=Matching,
        help="how a new warehouse compares text",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[..., DataFrame | None], *positionals: str
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add(land, "folder", "store")
    add(load_archives, "folder", "warehouse").add_argument(
        "--sample",
        type=int,
        nargs="?",
        const=loading.DEFAULT_SAMPLE_SIZE,
        metavar="N",
        help="load only the first N documents of each archive (N defaults to %(const)s)",
    )
    add(load_documents, "folder", "warehouse")
    add(publish, "warehouse", "output")
    add(workflow, "folder", "output")
    add(sql, "warehouse", "statement")
    add(check, "warehouse")
    add(compact, "warehouse")
    add(repair, "warehouse", "output")
    add(catalog, "warehouse", "database", "location")
    add(buckets, "warehouse", "database", "location").add_argument(
        "--count", type=int, help="the number of buckets"
    )
    add(index, "warehouse", "indexes")
    by_key = add(lookup, "indexes")
    by_key.add_argument("index", choices=KEYS)
    by_key.add_argument("key")
    by_key.add_argument("innings", type=int, nargs="?")
    add(export, "warehouse", "connection", "output")
    add(load_database, "warehouse", "folder", "connection", "output")
    add(forecast, "warehouse", "model")
    add(sheets, "sheets", "output").add_argument(
        "--max-gap-days",
        type=int,
        default=lineups.MAX_GAP_DAYS,
        help="the longest pause between a player's two teams",
    )
    add(train, "folder", "output").add_argument(
        "--infer-schema",
        action="store_true",
        help="take the features from the files instead of the standard columns",
    )
    for command in (
        add(tune, "policies", "grid", "output"),
        add(save_model, "policies", "output"),
    ):
        command.add_argument(
            "--model", choices=training.CANDIDATES, default="Linear Regression"
        )
    add(explain, "model", "policies", "output")
    add(price, "registry", "requests", "output")
    add(query, "tables").add_argument(
        "name", choices=named_queries(), metavar="name", help="one of: %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("scorebook").setLevel(logging.INFO)
    result = args.command(SparkSession.getActiveSession() or build_session(), args)
    if result is not None:
        (write_table(result, args.save) if args.save else result).show(
            args.show, truncate=60
        )
