"""Running totals, row numbers and rankings that avoid processing an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    nullifzero,
    sequence,
    spark_partition_id,
)

from scorebook.functions.nested import any_of
from scorebook.operators.frames import broadcast_if_small, repartition_by_row_count
from scorebook.operators.keyed import join_null_safe
from scorebook.session import checkpoint

Order = Sequence[Column | str]

_SLICE = "_slice"


def running_totals(
    df: DataFrame,
    order_by: Order,
    running: Mapping[str, Column],
    partition_by: Sequence[str] = (),
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add inclusive cumulative sums (``running``) and group totals (``overall``) of non-null amounts.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned evenly;
    each partition is summed locally and then offset by its group's totals from the other partitions.
    ``order_by`` should be unique within a group, because tied rows cannot be split across partitions.
    """
    overall = overall or {}
    amounts = {**running, **overall}
    # Range boundaries are sampled, so checkpoint to fix them before the rows are read twice.
    partitioned_df = checkpoint(
        df.repartitionByRange(*partition_by, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )
    local_window = Window.partitionBy(_SLICE, *partition_by)
    running_window = local_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums = {
        name: F.sum(amounts[name]).over(
            running_window if name in running else local_window
        )
        for name in amounts
    }
    if partitioned_df.rdd.getNumPartitions() == 1:
        # AQE coalesced the rows into one partition; making that explicit avoids a shuffle.
        return partitioned_df.coalesce(1).withColumns(local_sums).drop(_SLICE)

    # These two windows process only one row per group and range partition.
    group_window = Window.partitionBy(*partition_by)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = {name: f"_carried_{name}" for name in amounts}
    offsets_df = (
        partitioned_df.groupBy(_SLICE, *partition_by)
        .agg(*[F.sum(amounts[name]).alias(name) for name in amounts])
        .select(
            _SLICE,
            *partition_by,
            *[
                F.sum(name).over(preceding_window).alias(offset_cols[name])
                for name in running
            ],
            *[
                (F.sum(name).over(group_window) - col(name)).alias(offset_cols[name])
                for name in overall
            ],
            count("*").over(group_window).alias("_pieces"),
        )
        .filter(col("_pieces") > 1)
        .drop("_pieces")
    )
    # Safe to broadcast: a boundary splits at most one group, so there are at most two offset rows per partition.
    joined_df = join_null_safe(
        partitioned_df.withColumns(local_sums),
        broadcast(offsets_df),
        [_SLICE, *partition_by],
        "left",
    )
    totals = {name: col(name) + coalesce(offset_cols[name], lit(0)) for name in amounts}
    return joined_df.withColumns(totals).drop(_SLICE, *offset_cols.values())


def running_totals_by_id(
    df: DataFrame,
    running: Mapping[str, Column],
    partition_by: Sequence[str],
    overall: Mapping[str, Column],
    ids_per_block: int = 65536,
) -> DataFrame:
    """Like :func:`running_totals` ordered by ``id``, for stored rows, which are shuffled once and never checkpointed.

    Rows are summed within blocks of ``ids_per_block`` consecutive ids; only block totals are accumulated across blocks.
    """
    amounts = {**running, **overall}
    keys = [*partition_by, "_block"]
    block_sum_cols, offset_cols = (
        {name: f"_{prefix}_{name}" for name in amounts} for prefix in ("own", "carried")
    )
    blocked_df = df.withColumn("_block", floor(col("id") / ids_per_block))
    block_sums = [
        coalesce(F.sum(amounts[name]), lit(0)).alias(block_sum_cols[name])
        for name in amounts
    ]
    block_totals_df = checkpoint(
        blocked_df.groupBy(*keys).agg(count("*").alias("_rows"), *block_sums)
    )
    running_amounts, overall_amounts = (
        {name: col(block_sum_cols[name]) for name in names}
        for names in (running, overall)
    )
    offsets_df = checkpoint(
        running_totals(
            block_totals_df, ["_block"], running_amounts, partition_by, overall_amounts
        )
        .select(
            *keys,
            *[
                nullifzero(col(name) - col(block_sum_cols[name])).alias(
                    offset_cols[name]
                )
                for name in amounts
            ],
        )
        .filter(any_of(map(isnotnull, offset_cols.values())))
    )

    block_window = Window.partitionBy(*keys).orderBy("id")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = {
        name: F.sum(amounts[name]).over(
            running_window if name in running else unbounded_window
        )
        for name in amounts
    }
    partitioned_df = repartition_by_row_count(
        blocked_df, keys, block_totals_df.agg(F.sum("_rows")).first()[0] or 0
    )
    joined_df = join_null_safe(
        partitioned_df.withColumns(local_sums),
        broadcast_if_small(offsets_df),
        keys,
        "left",
    )
    totals = {
        name: coalesce(col(name) + col(offset_cols[name]), name, offset_cols[name])
        for name in amounts
    }
    return joined_df.withColumns(totals).drop("_block", *offset_cols.values())


def number_rows(df: DataFrame, order_by: Order, output_col: str = "place") -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given order."""
    return running_totals(df, order_by, {output_col: lit(1)})


def rolling_totals(
    df: DataFrame,
    partition_by: Sequence[str],
    position_col: str,
    amounts: Mapping[str, Column],
    window_size: int,
    block_rows: int = 4096,
) -> DataFrame:
    """Add rolling sums over each row and the ``window_size - 1`` preceding rows.

    ``position_col`` must number each group's rows without gaps. Groups are summed in blocks, and the trailing rows of
    each block are replicated into the next so that its windows are complete.
    """
    block_rows = max(block_rows, window_size)
    own_block = floor(col(position_col) / block_rows)
    last_block = floor((col(position_col) + window_size - 1) / block_rows)
    window = (
        Window.partitionBy(*partition_by, "_block")
        .orderBy(position_col)
        .rowsBetween(1 - window_size, 0)
    )
    return (
        df.withColumn("_block", explode(sequence(own_block, last_block)))
        .withColumns(
            {name: F.sum(amount).over(window) for name, amount in amounts.items()}
        )
        .filter(col("_block") == own_block)
        .drop("_block")
    )


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked in ``place``. Each task keeps only ``k`` rows, and only ``k`` are ranked."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_rows_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked in ``place``. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(col("place") <= k)
