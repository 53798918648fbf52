"""Validate raw quote requests against a model's input schema and price them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, trim, when
from pyspark.sql.types import IntegralType, StructField, StructType

from scorebook.functions.nested import record
from scorebook.functions.text import (
    INTEGER_PATTERN,
    PLAIN_DECIMAL_PATTERN,
    cast_if_matches,
)
from scorebook.learning.features import CODES_COLUMN
from scorebook.learning.stages import PREDICTION_COLUMN
from scorebook.operators.frames import with_fields_computed_once
from scorebook.premium.model import PremiumModel
from scorebook.premium.policies import START_DATE, START_YEAR, is_numeric, start_year
from scorebook.sources.store import Store

REQUEST_ID = "request_id"
BAD_COLUMN = "bad_column"

PRICED_TABLE = "priced_requests"
REFUSED_TABLE = "refused_requests"


def _parse_input(field: StructField) -> Column:
    """Parse a model input from its raw string. Numbers may have surrounding spaces but no other formatting."""
    if field.name == START_YEAR:
        return start_year()
    if not is_numeric(field):
        return col(field.name).try_cast(field.dataType)
    pattern = (
        INTEGER_PATTERN
        if isinstance(field.dataType, IntegralType)
        else PLAIN_DECIMAL_PATTERN
    )
    return cast_if_matches(trim(field.name), pattern, field.dataType.simpleString())


def _parse_requests(requests: DataFrame, input_schema: StructType) -> DataFrame:
    """Add the ``_inputs`` struct and ``bad_column``, which names the first non-blank numeric input that fails to parse."""
    required = [
        START_DATE if name == START_YEAR else name for name in input_schema.names
    ]
    if missing := [name for name in required if name not in requests.columns]:
        raise ValueError(f"the quote requests lack model inputs: {', '.join(missing)}")
    parsed = record(
        _inputs=record(**{field.name: _parse_input(field) for field in input_schema})
    )
    parse_errors = [
        when(isnull(f"_inputs.{field.name}") & (trim(field.name) != ""), field.name)
        for field in input_schema
        if is_numeric(field)
    ]
    first_error = coalesce(*parse_errors, lit(None).cast("string"))
    return with_fields_computed_once(requests, parsed, requests.columns).withColumn(
        BAD_COLUMN, first_error
    )


def conform_requests(
    requests: DataFrame, input_schema: StructType, *passthrough_cols: str
) -> DataFrame:
    """Return the id, ``passthrough_cols``, typed inputs and ``bad_column`` of each request, deduplicated by id.

    Raises ValueError listing any required input columns that are missing.
    """
    conformed = _parse_requests(requests, input_schema).select(
        REQUEST_ID, *passthrough_cols, "_inputs.*", BAD_COLUMN
    )
    return conformed.dropDuplicates([REQUEST_ID])


def refused_requests(requests: DataFrame, input_schema: StructType) -> DataFrame:
    """Return the requests that have a ``bad_column``, with their raw values, deduplicated by id."""
    refused = _parse_requests(requests, input_schema).filter(
        col(BAD_COLUMN).isNotNull()
    )
    return refused.drop("_inputs").dropDuplicates([REQUEST_ID])


def price_requests(requests: DataFrame, model: PremiumModel) -> DataFrame:
    """Return the ``prediction`` for each valid request, with counts of its missing inputs and unseen categories."""
    preprocessor = model.preprocessor
    input_schema = model.preprocessor.inputs
    accepted = conform_requests(requests, input_schema).filter(col(BAD_COLUMN).isNull())
    codes = {
        name: col(CODES_COLUMN)[index]
        for index, name in enumerate(preprocessor.categorical_features)
    }
    unseen = [
        isnotnull(field.name) & (codes.get(field.name, lit(0)) == 0)
        for field in input_schema
        if not is_numeric(field)
    ]
    counts = [
        sum((flag.cast("int") for flag in flags), lit(0)).alias(name)
        for name, flags in {
            "n_filled": map(isnull, input_schema.names),
            "n_unseen": unseen,
        }.items()
    ]
    return model.fitted.transform(preprocessor.transform(accepted)).select(
        REQUEST_ID, PREDICTION_COLUMN, *counts
    )


def publish_prices(
    requests: DataFrame, model: PremiumModel, output_dir: str
) -> DataFrame:
    """Replace ``priced_requests`` and ``refused_requests`` in the store at ``output_dir`` and return the former."""
    store = Store(requests.sparkSession, output_dir)
    tables = {
        PRICED_TABLE: price_requests(requests, model),
        REFUSED_TABLE: refused_requests(requests, model.preprocessor.inputs),
    }
    store.begin().write_all(tables, replace=True).commit()
    return store.read(PRICED_TABLE)
