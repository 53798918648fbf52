"""Near-duplicate detection for embeddings, using spherical k-means cells and blocked cosine similarity within each.

Cells overlap because a similar pair may straddle a boundary: a vector is assigned to every cell within a margin of its
best match. The margin is calibrated on held-out vectors to meet the target recall for pairs exactly at the threshold;
more similar pairs have higher recall. A pair is counted in the first cell it shares, and pairs below the threshold are
never linked. One vector is kept per connected component.

Each k-means model is fitted to a bounded sample within a single task. Oversized cells are split recursively, so cells
stay small regardless of the number of vectors. Any that remain large are compared in tiles. Duplicate vectors cannot be
split, but need no comparison either: all vectors within half the threshold angle of a centroid (the cell's core) are
linked to each other, so they are simply counted. Tiles emit only link counts and spanning links, never all pairs.

Null vectors, zero vectors and vectors with a null or non-finite component are never linked, nor are vectors of
different dimensions. Rows with a null ``vec_id`` are dropped. Rows that share a ``vec_id`` are deduplicated to their
minimum vector. Other columns are never read, and empty input produces empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from scorebook.functions.nested import record
from scorebook.llm.batches import run_offsets
from scorebook.llm.components import connected_components
from scorebook.llm.vector_cells import (
    Split,
    compare_blocks,
    fit_split,
    place,
    to_unit_vectors,
)
from scorebook.operators.frames import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    repartition_if_underparallelized,
)
from scorebook.operators.keyed import join_lookup
from scorebook.sources.tables import materialize_to_scratch

_SAMPLE_PER_CELL = 32
_MIN_SAMPLE = 4000
_MAX_LEVELS = 4
# Splitting a cell replicates its vectors a few times, so tiling is cheaper for cells of up to this many blocks.
_BLOCKS_PER_CELL = 4


@dataclass(frozen=True)
class CellSettings:
    """Settings for partitioning vectors into cells.

    ``recall`` is the fraction of pairs at the threshold retained at each level; 1 makes the search exact, at the cost
    of much more replication. Each split targets ``cell_rows`` rows per child cell and has at most ``fan_out`` children.
    It is fitted to about 32 vectors per child, capped at roughly ``max_sample_values`` values in total. Each task
    compares two blocks of ``block_rows`` rows.
    """

    recall: float = 0.98
    cell_rows: int = 256
    fan_out: int = 2048
    max_sample_values: int = 8_000_000
    block_rows: int = 4096
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES


def find_similar_vectors(
    vectors: DataFrame, threshold: float = 0.95, cells: CellSettings = CellSettings()
) -> DataFrame:
    """Return one row per ``vec_id`` with its near-duplicate count and connected component.

    ``n_links`` counts the other vectors whose ``embedding`` has a cosine similarity of at least ``threshold``.
    ``component_id`` is the smallest id in the component, and ``kept`` is true only for that vector.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not {threshold}")
    deduplicated_df = _deduplicate_by_id(vectors)
    # Spark orders NaN above infinity, and a null component makes the predicate null, so both are filtered out.
    is_valid = forall("vector", lambda x: F.abs(x) < math.inf) & exists(
        "vector", lambda x: x != 0
    )
    initial_cols = {
        "cell": size("vector").cast("long"),
        "earlier": array().cast("array<long>"),
        "is_core": lit(False),
    }
    assigned_df = repartition_if_underparallelized(
        deduplicated_df.filter(is_valid), vectors
    ).withColumns(initial_cols)
    oversized_df = sizes_df = _compute_cell_sizes(assigned_df)
    for _ in range(_MAX_LEVELS):
        if oversized_df.isEmpty():
            break
        assigned_df = _split_oversized_cells(
            assigned_df, oversized_df, threshold, cells
        )
        sizes_df = _compute_cell_sizes(assigned_df)
        oversized_df = sizes_df.filter(
            col("n_rows") - col("n_settled") > _BLOCKS_PER_CELL * cells.block_rows
        )

    links_df = materialize_to_scratch(
        _compare_within_cells(assigned_df, sizes_df, threshold, cells.block_rows),
        "vector-links",
    )
    link_counts_df = links_df.groupBy(col("node").alias("vec_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    components_df = connected_components(
        links_df.filter(col("node") != col("parent"))
    ).withColumnRenamed("node", "vec_id")
    return (
        deduplicated_df.select("vec_id")
        .join(link_counts_df.join(components_df, "vec_id", "left"), "vec_id", "left")
        .fillna(0, "n_links")
        .select(
            "vec_id",
            "n_links",
            coalesce("root", "vec_id").alias("component_id"),
            isnull("root").alias("kept"),
        )
    )


def drop_similar_vectors(
    vectors: DataFrame, threshold: float = 0.95, cells: CellSettings = CellSettings()
) -> DataFrame:
    """Drop near-duplicates, keeping the rows with the smallest ``vec_id`` in each component and all their columns."""
    components_df = find_similar_vectors(vectors, threshold, cells)
    duplicate_ids_df = materialize_to_scratch(
        components_df.filter(~col("kept")).select("vec_id"), "losers"
    )
    wrapped_df = vectors.filter(isnotnull("vec_id")).select(
        struct("*").alias("row"), "vec_id"
    )
    return wrapped_df.join(
        broadcast_if_small(duplicate_ids_df), "vec_id", "left_anti"
    ).select("row.*")


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the minimum vector for each ``vec_id``, aggregating only the vectors with duplicate ids.

    Single-precision input stays single precision to keep shuffles small.
    """
    vector_type = (
        "array<float>"
        if dict(vectors.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(vector_type).alias("vector")
    )
    df = df.filter(isnotnull("vec_id"))
    duplicate_ids_df = materialize_to_scratch(
        df.groupBy("vec_id").count().filter(col("count") > 1), "repeated-ids"
    )
    if duplicate_ids_df.isEmpty():
        return df
    flagged_df = join_lookup(df, duplicate_ids_df, ["vec_id"], "left")
    min_vectors_df = (
        flagged_df.filter(isnotnull("count")).groupBy("vec_id").agg(F.min("vector"))
    )
    return materialize_to_scratch(
        flagged_df.filter(isnull("count")).drop("count").union(min_vectors_df),
        "distinct-vectors",
    )


def _skip_comparison_key() -> Column:
    """Return a key shared by rows in a cell that need no comparison: they share an earlier cell or are in the core."""
    return coalesce(get("earlier", 0), when(col("is_core"), col("cell")))


def _compute_cell_sizes(assigned_df: DataFrame) -> DataFrame:
    """Return each cell's row count (``n_rows``), vector dimension (``width``) and largest skip group.

    A skip group is a set of rows sharing a :func:`_skip_comparison_key`. It is described by its size (``n_settled``),
    key (``settled_by``) and smallest id (``first_id``).
    """
    skip_groups_df = assigned_df.groupBy(
        "cell",
        size("vector").alias("width"),
        _skip_comparison_key().alias("settled_by"),
    ).agg(count("*").alias("n_settled"), F.min("vec_id").alias("first_id"))
    largest_group = F.max(
        when(isnotnull("settled_by"), struct("n_settled", "settled_by", "first_id"))
    ).alias("largest")
    sizes_df = skip_groups_df.groupBy("cell", "width").agg(
        F.sum("n_settled").alias("n_rows"), largest_group
    )
    return materialize_to_scratch(
        sizes_df.select("cell", "width", "n_rows", "largest.*").fillna(0, "n_settled"),
        "cell-sizes",
    )


def _split_oversized_cells(
    assigned_df: DataFrame, crowded: DataFrame, threshold: float, cells: CellSettings
) -> DataFrame:
    """Fit k-means to each oversized cell in ``crowded`` and reassign its vectors to the resulting child cells."""
    max_sample_rows = ceil(cells.max_sample_values / col("width"))
    n_rows = col("n_rows")
    recall = cells.recall
    n_cells = least(
        ceil(n_rows / cells.cell_rows),
        ceil(max_sample_rows / _SAMPLE_PER_CELL),
        lit(cells.fan_out),
    )
    sample_rate = (
        least(greatest(n_cells * _SAMPLE_PER_CELL, lit(_MIN_SAMPLE)), max_sample_rows)
        / n_rows
    )
    n_parts = ceil(n_rows / cells.block_rows)
    split_params_df = crowded.select(
        "cell",
        n_cells.alias("n_cells"),
        sample_rate.alias("rate"),
        n_parts.alias("n_parts"),
    )
    row_hash = pmod(xxhash64("vec_id", "cell"), lit(1 << 48))
    joined_df = join_lookup(assigned_df, split_params_df, ["cell"], "left").withColumn(
        "draw", row_hash
    )

    def fit_cell(sample: pa.Table) -> pa.Table:
        split = fit_split(
            to_unit_vectors(sample.sort_by("draw")["vector"]),
            sample["n_cells"][0].as_py(),
            threshold,
            recall,
        )
        split_cols = {"centroids": [split.centroids.tobytes()], "slack": [split.slack]}
        return pa.table(
            {"cell": sample["cell"][:1], "n_parts": sample["n_parts"][:1], **split_cols}
        )

    def assign_to_children(
        rows: pa.Table, centroids: bytes, slack: float
    ) -> Iterator[pa.Table]:
        return place(
            rows,
            Split(np.frombuffer(centroids).reshape(-1, len(rows["vector"][0])), slack),
            threshold,
        )

    samples_by_cell = joined_df.filter(col("draw") < col("rate") * (1 << 48)).groupBy(
        "cell"
    )
    fitted_df = samples_by_cell.applyInArrow(
        fit_cell, "cell long, n_parts long, centroids binary, slack double"
    )
    splits_df = materialize_to_scratch(fitted_df, "centroids")
    schema = f"vec_id long, vector {dict(assigned_df.dtypes)['vector']}, cell long, earlier array<long>, is_core boolean"
    if (
        splits_df.agg(F.sum(length("centroids") + 64)).first()[0] or 0
    ) <= cells.max_broadcast_bytes:
        broadcast_splits = assigned_df.sparkSession.sparkContext.broadcast(
            {row.cell: row[2:] for row in splits_df.collect()}
        )

        def reassign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                table = pa.table(batch).sort_by("cell")
                for start, end in pairwise(run_offsets(table["cell"].to_numpy())):
                    rows, split = table[start:end], broadcast_splits.value.get(
                        table["cell"][start].as_py()
                    )
                    yield from (
                        out_batch
                        for chunk in (
                            assign_to_children(rows, *split) if split else [rows]
                        )
                        for out_batch in chunk.to_batches()
                    )

        return assigned_df.mapInArrow(reassign_batches, schema)

    def reassign_partition(rows: pa.Table, split: pa.Table) -> pa.Table:
        if not len(rows) or not len(split):
            return rows.drop_columns("part")
        return pa.concat_tables(
            assign_to_children(
                rows, split["centroids"][0].as_py(), split["slack"][0].as_py()
            )
        )

    salted_df = joined_df.filter(isnotnull("rate")).select(
        *assigned_df.columns, pmod("draw", "n_parts").alias("part")
    )
    replicated_splits_df = splits_df.withColumn(
        "part", explode(sequence(lit(0).cast("long"), col("n_parts") - 1))
    )
    reassigned_df = (
        salted_df.groupBy("cell", "part")
        .cogroup(replicated_splits_df.groupBy("cell", "part"))
        .applyInArrow(reassign_partition, schema)
    )
    return materialize_to_scratch(
        joined_df.filter(isnull("rate"))
        .select(*assigned_df.columns)
        .union(reassigned_df),
        "placed-vectors",
    )


def _compare_within_cells(
    assigned_df: DataFrame, sizes: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return each linked ``node`` per tile, with its ``n_links`` in that tile and a ``parent`` in the same component.

    A large cell is divided into regular blocks, followed by blocks holding its largest skip group. Every pair of blocks
    is compared, unless both belong to the skip group.
    """
    n_regular_blocks = greatest(
        ceil((col("n_rows") - col("n_settled")) / block_rows), lit(1).cast("long")
    )
    n_skip_blocks = coalesce(ceil(col("n_settled") / block_rows), lit(0))
    in_skip_group = coalesce(_skip_comparison_key() == col("settled_by"), lit(False))
    row_hash = xxhash64("cell", "vec_id")
    block = when(
        in_skip_group, n_regular_blocks + pmod(row_hash, n_skip_blocks)
    ).otherwise(pmod(row_hash, n_regular_blocks))
    partner_block = explode(
        sequence(
            lit(0).cast("long"),
            n_regular_blocks + when(in_skip_group, 0).otherwise(n_skip_blocks) - 1,
        )
    )
    in_core = in_skip_group & (col("settled_by") == col("cell"))
    core_link = when(
        in_core, record(n_links=col("n_settled") - 1, parent=col("first_id"))
    )
    replicated_df = join_lookup(
        assigned_df, sizes.filter(col("n_rows") > block_rows), ["cell"], "left"
    ).select(
        "vec_id",
        "vector",
        "earlier",
        "cell",
        core_link.alias("core"),
        block.alias("block"),
        partner_block.alias("partner"),
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        ids, blocks, partner_blocks = (
            tile[name].to_numpy() for name in ("vec_id", "block", "partner")
        )
        n_left = np.count_nonzero(blocks <= partner_blocks)
        is_one_sided = n_left == len(tile) and blocks[0] != partner_blocks[0]
        n_links, roots = compare_blocks(tile, 0 if is_one_sided else n_left, threshold)
        np.minimum.at(min_ids := ids.copy(), roots, ids)
        tile_links = pa.table(
            {"node": ids, "n_links": n_links, "parent": min_ids[roots]}
        ).filter(n_links > 0)
        core_links = (
            tile.filter(partner_blocks == 0)
            .select(["vec_id", "core"])
            .drop_null()
            .flatten()
        )
        return pa.concat_tables(
            [tile_links, pa.table(core_links.columns, tile_links.column_names)]
        )

    tiles_df = replicated_df.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    return tiles_df.groupBy("cell", "low", "high").applyInArrow(
        compare_tile, "node long, n_links long, parent long"
    )
