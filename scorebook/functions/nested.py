"""Helpers for building and aggregating struct and array columns."""

import json
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, from_json, lit, struct, transform


def record(**fields: Column) -> Column:
    """Build a struct from named fields."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def array_literal(values: Iterable[str | float], element_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"ARRAY<{element_type}>")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND, evaluated in order."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR, evaluated in order."""
    return reduce(or_, conditions)


def coalesce_array(array: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array, F.array())


def array_sum(array: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Sum the integer ``value_fn`` of each element as a long. Return null if any value is null."""
    return aggregate(array, lit(0).cast("long"), lambda acc, x: acc + value_fn(x))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(F.array(value), lambda x: body(x))[0]
