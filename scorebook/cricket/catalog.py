"""Publish the warehouse as permanent views, so that any session on the same catalog can query it in plain SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit

from scorebook import schemas
from scorebook.functions.nested import record
from scorebook.operators.frames import union_all
from scorebook.sources import files
from scorebook.sources.store import Store

PUBLISHED_NAMES = {
    name: "matches" if name == "match_headers" else name for name in schemas.WAREHOUSE
}

_CURRENT_STATE_VIEW = "_current_state"


def publish_to_catalog(
    tables: Mapping[str, DataFrame], database: str, location: str
) -> None:
    """Snapshot the four tables to ``location`` and expose them as teams, matches, innings and deliveries.

    These are permanent views in the session catalog. All four select from one base view that unions the Parquet
    folders, so a single statement switches them atomically and no query sees a mix of snapshots. A query lists the
    files of all four tables but scans only the tables it references. Other sessions see the new snapshot on their
    next query, and running queries finish on the previous one.
    """
    spark = tables["teams"].sparkSession
    store = Store(spark, files.qualify_path(spark, location))
    snapshots = {
        PUBLISHED_NAMES[name]: tables[name].select(schema.names)
        for name, schema in schemas.WAREHOUSE.items()
    }
    store.begin().write_all(snapshots, replace=True).commit()
    create_database(spark, database, store.root)
    state_view = f"{quote_identifier(database)}.{_CURRENT_STATE_VIEW}"
    table_columns = [
        (name, column) for name in snapshots for column in snapshots[name].columns
    ]

    def build_null_padded_select(name: str) -> str:
        (folder,) = store.folders(name)
        select_list = ", ".join(
            f"{column if table == name else 'NULL'} AS {table}_{column}"
            for table, column in table_columns
        )
        return f"SELECT '{name}' AS table_name, {select_list} FROM parquet.{quote_identifier(folder)}"

    _create_or_alter_view(
        spark, state_view, " UNION ALL ".join(map(build_null_padded_select, snapshots))
    )
    for name, df in snapshots.items():
        select_list = ", ".join(f"{name}_{column} AS {column}" for column in df.columns)
        _create_or_alter_view(
            spark,
            f"{quote_identifier(database)}.{name}",
            f"SELECT {select_list} FROM {state_view} WHERE table_name = '{name}'",
        )


def _create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create the view, or alter it if it exists. ``CREATE OR REPLACE`` would briefly drop it."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def profile_published_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return each published column's position, type, row and null counts, min and max, read through the catalog."""

    def profile_table(name: str) -> DataFrame:
        df = spark.sql(f"SELECT * FROM {quote_identifier(database)}.{name}")
        column_stats = [
            record(
                table_name=lit(name),
                column_name=lit(column),
                column_no=lit(position),
                data_type=lit(data_type),
                n_rows=count("*"),
                n_nulls=count_if(isnull(column)),
                min_value=F.min(column).cast("string"),
                max_value=F.max(column).cast("string"),
            )
            for position, (column, data_type) in enumerate(df.dtypes, 1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return union_all(map(profile_table, PUBLISHED_NAMES.values()))


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database in the session catalog if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION :root",
        {"root": location},
    )


def quote_identifier(name: str) -> str:
    """Return ``name`` as a backtick-quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
