"""Publish the per-match tables bucketed by ``match_id``, so per-match aggregations and joins avoid a shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, regexp_extract

from scorebook import schemas
from scorebook.cricket.catalog import PUBLISHED_NAMES, create_database, quote_identifier
from scorebook.cricket.warehouse import PER_MATCH
from scorebook.session import map_concurrently
from scorebook.sources import files
from scorebook.sources.store import Store

DEFAULT_BUCKETS = 8

# Spark appends the bucket id to each file name in a bucketed table.
_BUCKET_ID_PATTERN = r"_(\d+)\.[^_]*$"


def publish_bucketed_tables(
    tables: Mapping[str, DataFrame],
    database: str,
    location: str,
    n_buckets: int | None = None,
) -> None:
    """Write the bucketed catalog tables ``matches``, ``innings`` and ``deliveries`` to ``location``.

    If ``n_buckets`` is omitted, tables previously published there keep their bucket count. The catalog is updated
    only after all three tables are written, and the old files are retained for running queries. A session that has
    already read a table uses its cached file listing until it runs ``REFRESH TABLE``.
    """
    spark = tables["deliveries"].sparkSession
    store = Store(spark, files.qualify_path(spark, location))
    n_buckets = (
        store.fact("n_buckets", DEFAULT_BUCKETS) if n_buckets is None else n_buckets
    )
    if n_buckets < 2:
        raise ValueError(f"there must be at least 2 buckets, not {n_buckets}")
    create_database(spark, database, store.root)
    qualified_names = {
        name: f"{quote_identifier(database)}.{PUBLISHED_NAMES[name]}"
        for name in PER_MATCH
    }
    existing_bucket_counts = {
        name: _get_bucket_count(spark, table)
        for name, table in qualified_names.items()
        if spark.catalog.tableExists(table)
    }
    batch = store.begin()

    def write_bucketed_table(name: str) -> None:
        # Rebalancing keeps the file count per bucket low while still splitting a skewed bucket across several tasks.
        df = tables[name].select(
            *schemas.WAREHOUSE[name].names, get_bucket_id(col("match_id"), n_buckets)
        )
        df = df.hint("rebalance", "bucket").drop("bucket")
        staging_table = f"{quote_identifier(database)}.{name}_{batch.attempt}"
        path = batch.reserve(PUBLISHED_NAMES[name], df.schema, replace=True)
        # Bucketed writes require saveAsTable. The staging table is external, so dropping it keeps the files.
        df.write.bucketBy(n_buckets, "match_id").sortBy("match_id").saveAsTable(
            staging_table, "parquet", path=path
        )
        spark.sql(f"DROP TABLE {staging_table}")

    map_concurrently(spark, write_bucketed_table, PER_MATCH)
    batch.commit(n_buckets=n_buckets)
    for name, table in qualified_names.items():
        (folder,) = store.folders(PUBLISHED_NAMES[name])
        if existing_bucket_counts.get(name) == n_buckets:
            spark.sql(f"ALTER TABLE {table} SET LOCATION :folder", {"folder": folder})
        else:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.sql(
                f"""CREATE TABLE {table} ({schemas.WAREHOUSE[name].toDDL()}) USING parquet
                CLUSTERED BY (match_id) SORTED BY (match_id) INTO {n_buckets} BUCKETS LOCATION :folder""",
                {"folder": folder},
            )


def get_bucket_id(match_id: Column, n_buckets: int) -> Column:
    """Return the bucket id that Spark assigns to ``match_id``."""
    return pmod(F.hash(match_id), lit(n_buckets)).alias("bucket")


def summarise_bucketed_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return each published match's ``bucket``, parsed from the file names, with per-table row and run totals."""

    def aggregate_table(
        name: str, prefix: str, runs: Column, *extra_columns: str
    ) -> DataFrame:
        bucket_id = regexp_extract("_metadata.file_name", _BUCKET_ID_PATTERN, 1).cast(
            "int"
        )
        df = spark.table(f"{quote_identifier(database)}.{name}").withColumn(
            "bucket", bucket_id
        )
        metrics = {"bucket": F.max("bucket"), "rows": count("*"), "runs": F.sum(runs)}
        agg_exprs = [
            expr.alias(f"{prefix}_{metric}") for metric, expr in metrics.items()
        ]
        return df.groupBy("match_id").agg(
            *agg_exprs, *[F.max(column).alias(column) for column in extra_columns]
        )

    n_buckets = _get_bucket_count(spark, f"{quote_identifier(database)}.deliveries")
    metric_columns = [
        "header_rows",
        "innings_rows",
        "delivery_rows",
        "innings_runs",
        "delivery_runs",
    ]
    return (
        aggregate_table("matches", "header", lit(0), "match_type")
        .join(aggregate_table("innings", "innings", col("runs")), "match_id", "full")
        .join(
            aggregate_table("deliveries", "delivery", col("runs_total")),
            "match_id",
            "full",
        )
        .withColumn(
            "bucket", coalesce("header_bucket", "innings_bucket", "delivery_bucket")
        )
        .select(
            "match_id",
            "bucket",
            lit(n_buckets).alias("n_buckets"),
            "match_type",
            *metric_columns,
        )
        .fillna(0, metric_columns)
    )


def _get_bucket_count(spark: SparkSession, table: str) -> int:
    """Return the table's bucket count from the catalog.

    Raises ValueError unless the table is external and bucketed by ``match_id``, so other tables are never replaced.
    """
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }
    if (metadata["Type"], metadata.get("Bucket Columns")) != (
        "EXTERNAL",
        "[`match_id`]",
    ):
        raise ValueError(f"{table} exists, and was not published in buckets")
    return int(metadata["Num Buckets"])
