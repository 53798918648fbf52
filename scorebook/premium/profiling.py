"""Profile policy data before training."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    md5,
    percentile_approx,
    posexplode,
    sequence,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StructType

from scorebook import schemas
from scorebook.functions.nested import record
from scorebook.functions.numbers import finite_or_null
from scorebook.premium.policies import (
    ID,
    LABEL,
    START_DATE,
    is_numeric,
    model_inputs,
    compute_premium_fences,
)
from scorebook.sources.csv_records import MAX_RECORD_BYTES
from scorebook.sources.policy_csv import (
    TOO_MANY_FIELDS,
    column_name,
    list_exports,
    read_number,
    read_values,
)


def infer_column_roles(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Infer each CSV column's type from all its values, and derive its role in training.

    Column names come from the file headers; a column that appears at different positions gets the lowest one.
    Integer columns with missing values are inferred as doubles. Only records with too many fields are skipped.
    Records over ``max_record_bytes`` are scanned in chunks, so the limit bounds memory without affecting the result.
    """
    exports = list_exports(spark, folder).withColumn("layout", md5(to_json("headings")))
    value = col("value")
    padded_fields = transform(
        sequence(lit(0), col("width") - 1), lambda index: get("fields", index)
    )
    records = read_values(exports, "layout", max_record_bytes=max_record_bytes)
    records = records.filter(~col("fault").eqNullSafe(TOO_MANY_FIELDS))
    cells = records.select("layout", posexplode(padded_fields).alias("index", "value"))
    position_stats = cells.groupBy("layout", "index").agg(
        count_if(value.isNull()).alias("n_missing"),
        count_if(read_number(value, LongType()).isNull()).alias("n_not_whole"),
        count_if(value.isNotNull() & read_number(value, DoubleType()).isNull()).alias(
            "n_texts"
        ),
    )
    headers = exports.select(
        "layout", posexplode("headings").alias("index", "column_name")
    ).distinct()
    column_stats = (
        headers.join(position_stats, ["layout", "index"], "left")
        .fillna(0)
        .groupBy("column_name")
        .agg(
            F.min("index").alias("index"),
            F.sum("n_missing").alias("n_missing"),
            (F.sum("n_not_whole") == 0).alias("all_whole"),
            (F.sum("n_texts") == 0).alias("all_numbers"),
        )
    )
    name = column_name(col("column_name"))
    inferred_type = (
        when(col("all_whole"), "bigint")
        .when(col("all_numbers"), "double")
        .otherwise("string")
    )
    role = (
        when(name == ID, "dropped")
        .when(name == START_DATE, "date")
        .when(name == LABEL, "label")
        .when(col("all_numbers"), "numeric")
        .otherwise("categorical")
    )
    return column_stats.select(
        "column_name",
        (col("index") + 1).alias("column_no"),
        inferred_type.alias("inferred_type"),
        role.alias("role"),
        "n_missing",
    )


def infer_export_schema(spark: SparkSession, folder: str) -> StructType:
    """Infer the schema of policy exports with arbitrary features, using the types from :func:`infer_column_roles`.

    The id, start date and premium columns keep their declared types. Raises ValueError if any of them is missing.
    """
    roles = infer_column_roles(spark, folder).orderBy("column_no", "column_name")
    types = dict(
        roles.select(column_name(col("column_name")), "inferred_type").collect()
    )
    required_types = {
        name: schemas.POLICIES[name].dataType.simpleString()
        for name in (ID, START_DATE, LABEL)
    }
    if missing := [name for name in required_types if name not in types]:
        raise ValueError(f"the exports lack the columns {', '.join(missing)}")
    types |= required_types
    return StructType.fromDDL(
        ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())
    )


def summarize_outliers(policies: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return one row with the count, quartiles, outlier fences and outlier count of the finite premiums."""
    fences = compute_premium_fences(policies, iqr_multiplier)
    premium = finite_or_null(col(LABEL))
    return policies.agg(
        count(premium).alias("n_labels"),
        *[
            lit(value).cast("double").alias(name)
            for name, value in asdict(fences).items()
        ],
        count_if(~fences.contain(premium)).alias("n_outside"),
    )


def approximate_quartiles(policies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the quartiles of each numeric feature and the premium in one scan, using fixed-size sketches.

    The rank error is at most the number of values divided by ``accuracy``.
    """
    names = [
        *[field.name for field in model_inputs(policies.schema) if is_numeric(field)],
        LABEL,
    ]
    values = {name: finite_or_null(col(name).cast("double")) for name in names}
    summaries = [
        record(
            column_name=lit(name),
            n_values=count(value),
            quartiles=percentile_approx(value, [0.25, 0.5, 0.75], accuracy),
        )
        for name, value in values.items()
    ]
    quartiles = [get("quartiles", index).alias(f"q{index + 1}") for index in range(3)]
    summary_df = policies.agg(array(*summaries).alias("columns")).select(
        inline("columns")
    )
    return summary_df.select("column_name", "n_values", *quartiles)
