"""Key-based deduplication, joins and lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from scorebook.operators.frames import MAX_BROADCAST_BYTES, measure_bytes

_MAX_LISTED_KEYS = 10_000
_BLOOM_FILTER_SLOTS = 1 << 20
# Salts are hash-partitioned, so the load is balanced only if each task gets many of them.
_SALTS_PER_TASK = 16


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces keys with many versions before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(latest.alias("_last"))
        .select(*keys, "_last.*")
        .select(*df.columns)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null keys match each other, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join a stored ``df`` to a lookup table with one row per key, salting the keys to handle skew.

    Each row's salt comes from its own hash, and a lookup row is replicated only for the salts that occur with its key.
    """
    n_salts = _SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(n_salts)))
    salted_lookup = join_null_safe(
        salted_df.select(*keys, "_salt").distinct(), lookup, keys
    )
    return join_null_safe(salted_df, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast join a stored ``lookup`` if it fits in ``max_bytes``; otherwise fall back to :func:`join_salted`."""
    if measure_bytes(lookup) <= max_bytes:
        return join_null_safe(df, broadcast(lookup), keys, how)
    return join_salted(df, lookup, keys, how)


def with_lookups(
    df: DataFrame,
    output_col: str,
    keys: Sequence[Column],
    broadcast_lookup: DataFrame,
    shuffle_lookups: Mapping[int, DataFrame],
) -> DataFrame:
    """Add an array column with the lookup value of each key, or 0 if it is missing. Supports streaming DataFrames.

    Each lookup table has a key column and a numeric value column. ``broadcast_lookup`` is broadcast once for all keys,
    so the caller must bound its size. ``shuffle_lookups`` maps positions in ``keys`` to tables of the remaining
    entries. Frequent keys belong in ``broadcast_lookup`` to avoid skew.
    """
    value_cols = [f"_found_{index}" for index in range(len(keys))]
    broadcast_lookup, (key_type, value_type) = broadcast(
        broadcast_lookup.toDF("_key", "_number")
    ), (field.dataType for field in broadcast_lookup.schema)
    for index, (value_col, key) in enumerate(zip(value_cols, keys)):
        df = (
            df.join(broadcast_lookup, key == col("_key"), "left")
            .drop("_key")
            .withColumnRenamed("_number", value_col)
        )
        if index in shuffle_lookups:
            # Rows that need no lookup get a row hash as their join key to avoid skew.
            needs_lookup = isnull(value_col) & key.isNotNull()
            join_key = when(needs_lookup, key).otherwise(
                xxhash64(*df.columns).cast(key_type)
            )
            df = df.join(
                shuffle_lookups[index].toDF("_key", "_number"),
                join_key == col("_key"),
                "left",
            )
            df = df.withColumn(
                value_col, when(needs_lookup, col("_number")).otherwise(col(value_col))
            )
            df = df.drop("_key", "_number")
    values = array(*[coalesce(value_col, lit(0)) for value_col in value_cols]).cast(
        ArrayType(value_type)
    )
    return df.withColumn(output_col, values).drop(*value_cols)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    max_listed: int = _MAX_LISTED_KEYS,
    n_slots: int = _BLOOM_FILTER_SLOTS,
) -> DataFrame:
    """Keep one row per key, shuffling only rows whose key may be duplicated. Suited to large rows with few duplicates.

    Up to ``max_listed`` duplicate keys are applied as an IN filter on the scan. Beyond that, a Bloom filter is
    broadcast as a table of at most ``n_slots`` rows. As it fills, false positives cause more unique rows to be
    shuffled, but the result is unchanged.
    """
    key_hash = xxhash64(*keys)
    duplicates_df = (
        df.groupBy(key_hash.alias("_digest")).count().filter(col("count") > 1)
    )
    duplicate_hashes = duplicates_df.limit(max_listed + 1).collect()
    if len(duplicate_hashes) <= max_listed:
        input_df = df
        maybe_duplicate = key_hash.isin([row[0] for row in duplicate_hashes])
    else:
        slot, mask = _bloom_slot_and_mask(col("_digest"), n_slots)
        bloom_filter_df = duplicates_df.groupBy(slot.alias("_slot")).agg(
            bit_or(mask).alias("_bits")
        )
        slot, mask = _bloom_slot_and_mask(key_hash, n_slots)
        input_df = df.join(broadcast(bloom_filter_df), slot == col("_slot"), "left")
        maybe_duplicate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return (
        input_df.filter(~maybe_duplicate)
        .unionByName(input_df.filter(maybe_duplicate).dropDuplicates(list(keys)))
        .drop("_slot", "_bits")
    )


def _bloom_slot_and_mask(key_hash: Column, n_slots: int) -> tuple[Column, Column]:
    """Return a hash's Bloom filter slot, derived from its low bits, and a two-bit mask, derived from its high bits."""
    bit_positions = [
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (52, 58)
    ]
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return pmod(key_hash, lit(n_slots)), first_bit.bitwiseOR(second_bit)
