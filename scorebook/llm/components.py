"""Distributed connected components using local contraction and pointer jumping."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from scorebook.operators.frames import MAX_BROADCAST_BYTES
from scorebook.operators.keyed import join_lookup
from scorebook.sources.files import temporary_folder
from scorebook.sources.tables import materialize_to_scratch, write_table

LINK_SCHEMA = "node long, parent long"


def connected_components(
    links: DataFrame,
    links_per_task: int = 1_000_000,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Map each ``node`` to the smallest node in its component (``root``), given ``node``-``parent`` links.

    The roots themselves are omitted from the result.

    Each iteration contracts bounded groups of links into star graphs, then points every node at its grandparent.
    The first iteration groups links by a hash of both endpoints, which caps each node's parents at the number of
    groups. Later iterations group by child node, and pointer jumping uses a broadcast or salted join, so the links of
    a high-degree node never all land in one task. Every iteration is checkpointed to shared storage.
    """
    spark = links.sparkSession
    with temporary_folder(spark, "components") as temp_dir:
        links = write_table(
            links.select("node", "parent").distinct(), f"{temp_dir}/links"
        )
        n_groups = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(links.count() / links_per_task),
        )
        for iteration in count():
            group_id = pmod(
                xxhash64("node", lit(iteration) if iteration else "parent"),
                lit(n_groups),
            )
            contracted_df = (
                links.withColumn("group", group_id)
                .groupBy("group")
                .applyInArrow(_contract_links, LINK_SCHEMA)
            )
            stars_df = write_table(contracted_df, f"{temp_dir}/stars-{iteration}")
            parents_df = stars_df.groupBy("node").agg(
                F.min("parent").alias("root"), F.max("parent").alias("rival")
            )
            grandparents_df = parents_df.select(col("node").alias("parent"), "root")
            jumps_df = write_table(
                stars_df.select("parent").distinct().join(grandparents_df, "parent"),
                f"{temp_dir}/{iteration}",
            )
            if (
                jumps_df.isEmpty()
                and parents_df.filter(col("root") != col("rival")).isEmpty()
            ):
                return materialize_to_scratch(parents_df.drop("rival"), "components")
            joined_df = join_lookup(
                stars_df, jumps_df, ["parent"], "left", max_broadcast_bytes
            )
            links = joined_df.select("node", coalesce("root", "parent").alias("parent"))


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node 0 to ``n_nodes`` - 1 via the ``left``-``right`` links."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def build_star_links(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return a spanning forest that links each non-root node directly to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        find_component_roots(len(nodes), endpoints[: len(left)], endpoints[len(left) :])
    ]
    return pa.table({"node": nodes[roots != nodes], "parent": roots[roots != nodes]})


def _contract_links(links: pa.Table) -> pa.Table:
    return build_star_links(links["node"].to_numpy(), links["parent"].to_numpy())
