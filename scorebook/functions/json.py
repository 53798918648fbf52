"""Strict parsing of untrusted JSON using Spark's built-in functions.

``from_json`` alone is too permissive for validation: it ignores trailing text, coerces any value to a
string if the schema asks for one, and returns null for both missing keys and explicit nulls. Scalars are
therefore validated as VARIANT, which preserves their JSON type. Objects whose key order matters are parsed
as maps, because VARIANT sorts keys.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    size,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from scorebook.functions.nested import let

_CORRUPT_RECORD_COLUMN = "_mismatch"
_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_QUOTED_BRACE_PATTERN = r'"(?:\{|\\u007[bB])'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in VARIANT objects, keeping the last value. This is only configurable per session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column, schema_ddl: str) -> Column:
    """Parse the fields in ``schema_ddl`` from a JSON object. Validate the result with :func:`fits`."""
    return from_json(
        text, f"{schema_ddl}, {_CORRUPT_RECORD_COLUMN} STRING", _PARSE_OPTIONS
    )


def parse_elements(elements: Column, element_type: str) -> Column:
    """Parse an array of JSON strings into an ``items`` field in one call. Validate the result with :func:`fits`."""
    wrapped_json = concat(
        lit('{"items":['), array_join(elements, ",", "null"), lit("]}")
    )
    return parse_object(wrapped_json, f"items ARRAY<{element_type}>")


def fits(parsed: Column) -> Column:
    """Check that the parsed JSON was an object whose containers and integers match the schema."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def parse_object_strict(text: Column, schema_ddl: str) -> Column:
    """Parse ``text`` if it is exactly one well-formed object matching ``schema_ddl``; otherwise return null."""
    # Append a sentinel holding the input's hash. The parser only reaches it if the object has no trailing content.
    checksum = xxhash64(text).cast("string")
    with_sentinel = array(text, concat(lit('{"_seal":'), checksum, lit("}")))

    def extract_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            fits(parsed) & (size(items) == 2) & (get(items, 1)["_seal"] == checksum)
        )
        return when(is_valid, get(items, 0))

    return let(
        parse_elements(with_sentinel, f"STRUCT<{schema_ddl}, _seal STRING>"),
        extract_if_valid,
    )


def is_single_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object, ignoring surrounding whitespace."""
    return parse_object_strict(text, "_unused STRING").isNotNull()


def has_keys(text: Column, *keys: str) -> Column:
    """Check whether ``text`` is a JSON object containing all ``keys``, even if their values are null."""
    missing_keys = array_except(lit(list(keys)), json_object_keys(text))
    return array_size(missing_keys).eqNullSafe(0)


def is_explicit_null(text: Column, parsed: Column, key: str) -> Column:
    """Check whether ``parsed[key]`` is null even though the key is present in ``text``."""
    return parsed[key].isNull() & has_keys(text, key)


def has_quoted_brace(text: Column) -> Column:
    """Check whether any JSON string starts with a brace and could be mistaken for an object once unquoted."""
    return text.rlike(_QUOTED_BRACE_PATTERN)


def _mask_quoted_braces(text: Column) -> Column:
    return regexp_replace(text, _QUOTED_BRACE_PATTERN, '" ')


def extract_object_elements(
    text: Column, parsed: Column, key: str, needs_masking: Column
) -> Column:
    """Return the JSON elements of a field parsed as ARRAY<STRING>, replacing non-objects with null.

    ``needs_masking`` is :func:`has_quoted_brace` of the document; a second parse only runs when it is true.
    """
    reparsed = parse_object(_mask_quoted_braces(text), f"{key} ARRAY<STRING>")
    masked_elements = when(needs_masking, reparsed[key]).otherwise(parsed[key])
    return zip_with(
        parsed[key],
        masked_elements,
        lambda element, masked: when(masked.startswith("{"), element),
    )


def extract_first_members(objects: Column, needs_masking: Column) -> Column:
    """Return the first ``key`` and ``value`` of each JSON object in the array.

    ``value`` is a JSON string if it is an object, and null otherwise. Null or empty objects yield null.
    """

    def parse_first_members(json_strings: Column) -> Column:
        maps = parse_elements(json_strings, "MAP<STRING, STRING>")["items"]
        return transform(maps, lambda members: get(map_entries(members), 0))

    def nullify_non_objects(members: Column) -> Column:
        masked_members = when(
            needs_masking, parse_first_members(transform(objects, _mask_quoted_braces))
        ).otherwise(members)
        return zip_with(
            members,
            masked_members,
            lambda member, masked: member.withField(
                "value", when(masked["value"].startswith("{"), member["value"])
            ),
        )

    return let(parse_first_members(objects), nullify_non_objects)


def is_text(value: Column) -> Column:
    """Check whether a VARIANT is a string, an explicit null or missing."""
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")


def is_empty(value: Column) -> Column:
    """Check whether a VARIANT is missing, null, or an empty array, object or string."""
    return value.isNull() | to_json(value).isin("null", "[]", "{}", '""')


def as_text(value: Column) -> Column:
    """Cast a VARIANT to a string."""
    return value.try_cast("string")
