"""Hierarchical weighted rendezvous hashing over regions, racks and shards, using only DataFrame functions.

Each row is routed from the root of the tree to a leaf. At each level, every child samples an exponential arrival
time, with its weight as the rate, from a hash of the row's key and the child's path; the earliest child is chosen.
Shards therefore receive rows in proportion to their weights, and changing a weight only moves rows into or out of
the subtrees that contain it.

A rack may have vacant positions. They count toward their ancestors' weights, but a subtree's arrival time is delayed
by the gap between its earliest position of any kind and its earliest active shard. Because the exponential
distribution is memoryless, active shards keep their exact shares, and filling a vacancy only moves rows into the
new shard.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    col,
    element_at,
    from_json,
    inline,
    lit,
    log,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from scorebook.functions.nested import let
from scorebook.llm import corpus

_LEVELS = ("region", "rack", "shard")
_MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Shard:
    """A position in a rack. If ``number`` is None, the position is vacant and receives no rows."""

    number: int | None
    weight: float = 1.0


Topology = Sequence[Sequence[Sequence[Shard]]]


def even_topology(
    shards: int, racks_per_region: int = 2, shards_per_rack: int = 2
) -> Topology:
    """Build a topology of equal-weight shards, numbered rack by rack. Adding a shard only moves rows into it."""
    num_regions = math.ceil(shards / (racks_per_region * shards_per_rack))
    leaves = [
        Shard(n if n < shards else None)
        for n in range(num_regions * racks_per_region * shards_per_rack)
    ]
    racks = [
        leaves[i : i + shards_per_rack] for i in range(0, len(leaves), shards_per_rack)
    ]
    return [
        racks[i : i + racks_per_region] for i in range(0, len(racks), racks_per_region)
    ]


def locate_shard(key: Column, topology: Topology, seed: int = 0) -> Column:
    """Return a struct of the ``region``, ``rack`` (within the region) and ``shard`` that a key maps to."""
    root = _build_topology_node(topology, ())
    if not root["open"]:
        raise ValueError("the topology has no open shard")
    regions = from_json(lit(json.dumps(root["children"])), _children_type(len(_LEVELS)))

    def sample_exponential(node: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key, node["path"], lit(seed)), 12) + 0.5
        ) / 2.0**52
        return -log(uniform) / node["weight"]

    def arrival_time(node: Column, height: int) -> Column:
        if not height:
            return when(node["open"], sample_exponential(node))
        earliest_active = array_min(
            transform(node["children"], lambda child: arrival_time(child, height - 1))
        )
        earliest = array_min(transform(node["children"], sample_exponential))
        return sample_exponential(node) + when(node["full"], 0.0).otherwise(
            earliest_active - earliest
        )

    def descend(nodes: Column, path: list[Column]) -> Column:
        if len(path) == len(_LEVELS):
            return struct(
                *[node["number"].alias(level) for node, level in zip(path, _LEVELS)]
            )
        arrival_times = transform(
            nodes, lambda node: arrival_time(node, len(_LEVELS) - len(path) - 1)
        )
        earliest_index = let(
            arrival_times,
            lambda times: array_position(times, array_min(times)).cast("int"),
        )
        return let(
            element_at(nodes, earliest_index),
            lambda node: descend(node["children"], [*path, node]),
        )

    return descend(regions, [])


def assign_shards(docs: DataFrame, topology: Topology, seed: int = 0) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``region``, ``rack``, ``shard`` and ``slot``.

    ``slot`` numbers a shard's rows consecutively from 0, in a deterministic shuffled order. Assignment depends on
    ``doc_id`` and not on the text, so duplicate rows get adjacent slots in the same shard. Slots are computed per
    hash bucket to avoid numbering a whole shard in a single task.
    """
    num_buckets = corpus.get_shuffle_partitions(docs)
    key = col("doc_id").cast("long")
    assigned_df = corpus.wrap_in_struct(
        docs, key.alias("key"), inline(array(locate_shard(key, topology, seed)))
    ).withColumns(
        {
            "order": xxhash64("key", lit(seed)),
            "slice": pmod(F.hash("key", lit(seed)), lit(num_buckets)),
        }
    )
    shard_window = Window.partitionBy("shard").orderBy("slice")
    offsets_df = (
        assigned_df.groupBy("shard", "slice")
        .count()
        .select(
            "shard",
            "slice",
            (F.sum("count").over(shard_window) - col("count")).alias("offset"),
        )
    )
    if (
        num_buckets * sum(len(rack) for region in topology for rack in region)
        <= _MAX_BROADCAST_ROWS
    ):
        offsets_df = broadcast(offsets_df)
    return (
        assigned_df.withColumn(
            "place",
            row_number().over(
                Window.partitionBy("shard", "slice").orderBy("order", "key")
            ),
        )
        .join(offsets_df, ["shard", "slice"])
        .select("row", *_LEVELS, (col("offset") + col("place") - 1).alias("slot"))
    )


def write_shards(docs: DataFrame, topology: Topology, path: str, seed: int = 0) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by region, rack and shard."""
    assign_shards(docs, topology, seed).sortWithinPartitions(
        *_LEVELS, "slot"
    ).write.parquet(path, partitionBy=_LEVELS)


def _build_topology_node(subtree: Shard | Sequence, path: tuple[int, ...]) -> dict:
    """Build a node with its total weight and flags for whether any (``open``) or all (``full``) leaves are active."""
    node_path = "/".join(map(str, path))
    if isinstance(subtree, Shard):
        if not subtree.weight > 0:
            raise ValueError(
                f"the weight at {node_path} must be positive; leave a place vacant to empty it"
            )
        is_active = subtree.number is not None
        return {
            "path": node_path,
            "number": subtree.number,
            "weight": subtree.weight,
            "open": is_active,
            "full": is_active,
        }
    children = [
        _build_topology_node(child, (*path, i)) for i, child in enumerate(subtree)
    ]
    if not children:
        raise ValueError("every region needs a rack, and every rack a place")
    return {
        "path": node_path,
        "number": path[-1] if path else None,
        "weight": sum(child["weight"] for child in children),
        "open": any(child["open"] for child in children),
        "full": all(child["full"] for child in children),
        "children": children,
    }


def _children_type(levels: int) -> str:
    children_field = f", children: {_children_type(levels - 1)}" if levels > 1 else ""
    return f"array<struct<path: string, number: int, weight: double, open: boolean, full: boolean{children_field}>>"
