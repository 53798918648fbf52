"""Parse names, dates and numbers from untrusted strings. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    coalesce,
    java_method,
    lit,
    lower,
    octet_length,
    regexp_replace,
    substring,
    substring_index,
    trim,
    when,
)

INTEGER_PATTERN = r"[+-]?[0-9]+"
# More than 308 digits before the decimal point could overflow a double.
PLAIN_DECIMAL_PATTERN = r"[+-]?[0-9]{1,308}(?:\.[0-9]+)?"
SCIENTIFIC_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` only if it fully matches ``pattern``, since Spark's casts accept many looser formats."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_date_prefix(text: Column) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd or yyyyMMdd date, ignoring any time or zone after them."""
    iso_date = regexp_replace(
        substring(text, 1, 10), r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"
    )
    return cast_if_matches(iso_date, _DATE_PATTERN, "date")


def parse_local_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time as a timestamp without a time zone."""
    return cast_if_matches(
        text, rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?", "timestamp_ntz"
    )


def base_name(path: Column) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """Return the file name without its last extension. Leading dots are not extension separators."""
    return regexp_replace(base_name(path), r"(?s)\A(\.*[^.].*)\.[^.]*\z", "$1")


def fold_case_and_accents(name: Column) -> Column:
    """Apply Unicode canonical decomposition (NFD), strip non-spacing marks and lowercase the name."""
    # Spark has no Unicode normalisation function, but it bundles ICU for collation support.
    # In a grouping or sort, the call runs for every row regardless of any enclosing condition.
    non_null_name = coalesce(name, lit(""))
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), non_null_name, lit(False)
    )
    has_non_ascii = octet_length(name) > char_length(name)
    return lower(
        when(has_non_ascii, regexp_replace(decomposed, r"\p{Mn}", "")).otherwise(name)
    )


def fold_spelling(name: Column) -> Column:
    """Apply :func:`fold_case_and_accents`, drop apostrophes, and collapse whitespace, hyphens and dots to a space."""
    without_apostrophes = regexp_replace(fold_case_and_accents(name), "['’]", "")
    return trim(regexp_replace(without_apostrophes, r"[\s\p{Z}\p{Pd}.]+", " "))
