"""Test that rows are distributed by shard weight and are reassigned only where the topology changes."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col

from scorebook.llm import queries, sharding
from scorebook.llm.sharding import Shard, even_topology
from tests.llm.support import make_edge_case_rows, make_documents_df
from tests.support.compare import assert_rows

N_KEYS = 12_000


def collect_shard_assignments(spark, *topologies):
    columns = [
        sharding.locate_shard(col("id"), topology)["shard"].alias(f"tree{i}")
        for i, topology in enumerate(topologies)
    ]
    return list(zip(*spark.range(N_KEYS).select(columns).collect()))


def test_slots_are_contiguous_and_scale_out_moves_rows_only_to_new_shard(
    spark, corpus_dir, documents
):
    assignments_df = queries.shard_assignment(spark, corpus_dir)
    texts = {row["doc_id"]: row["text"].encode() for row in documents}
    expected = [
        {"doc_id": doc_id, "size": len(text) + 1, "text_crc32": zlib.crc32(text)}
        for doc_id, text in texts.items()
    ]
    assert_rows(assignments_df.select(*expected[0]), expected)
    slots_by_shard = defaultdict(list)
    for row in assignments_df.collect():
        slots_by_shard[row.shard].append(row.slot)
        assert row.law == "key" and row.grown_shard in (row.shard, 8)
    assert sorted(slots_by_shard) == list(range(8))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assignment_matches_reference_rendezvous_hashing(spark):
    topology = [[[Shard(0, 2), Shard(1)], [Shard(2, 0.5)]], [[Shard(3, 3), Shard(4)]]]

    def subtree_weight(node):
        return (
            node.weight if isinstance(node, Shard) else sum(map(subtree_weight, node))
        )

    def rendezvous_score(key, path, node):
        hash_value = 42
        for data in (
            struct.pack("<q", key),
            "/".join(map(str, path)).encode(),
            struct.pack("<i", 0),
        ):
            hash_value = xxhash.xxh64_intdigest(data, hash_value)
        return -math.log(((hash_value >> 12) + 0.5) / 2**52) / subtree_weight(node)

    def find_shard(key, node, path=()):
        if isinstance(node, Shard):
            return node.number
        best_child = min(
            range(len(node)), key=lambda i: rendezvous_score(key, (*path, i), node[i])
        )
        return find_shard(key, node[best_child], (*path, best_child))

    assert collect_shard_assignments(spark, topology) == [
        tuple(find_shard(key, topology) for key in range(N_KEYS))
    ]


def test_adding_shard_preserves_balance_and_moves_rows_only_to_new_shard(spark):
    assignments = collect_shard_assignments(spark, *map(even_topology, range(1, 12)))
    for n_shards, (before, after) in enumerate(
        zip(assignments, assignments[1:]), start=1
    ):
        assert all(new in (old, n_shards) for old, new in zip(before, after))
        assert Counter(after) == pytest.approx(
            dict.fromkeys(range(n_shards + 1), N_KEYS / (n_shards + 1)), rel=0.12
        )


def test_increasing_shard_weight_moves_rows_only_into_ancestor_subtrees(spark):
    def make_topology(weight):
        return [
            [[Shard(0, weight), Shard(1)], [Shard(2), Shard(3, 2)]],
            [[Shard(4, 3)], [Shard(5), Shard(None, 4)]],
        ]

    before, after = collect_shard_assignments(spark, make_topology(1), make_topology(4))
    moves = {(old, new) for old, new in zip(before, after) if old != new}
    assert all(
        new == 0 if old == 1 else new < 2 if old < 4 else new < 4 for old, new in moves
    )
    assert not any(old == 0 for old, _ in moves)
    assert Counter(after) == pytest.approx(
        {shard: N_KEYS * w / 12 for shard, w in enumerate([4, 1, 1, 2, 3, 1])}, rel=0.12
    )


def test_written_shards_are_independent_of_input_order(spark, tmp_path):
    rows = make_edge_case_rows()
    sharding.write_shards(
        make_documents_df(spark, rows), even_topology(5), f"{tmp_path}/shards"
    )
    reordered_df = sharding.assign_shards(
        make_documents_df(spark, rows[::-1]).repartition(3), even_topology(5)
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/shards"), reordered_df.toArrow().to_pylist()
    )
    assert (tmp_path / "shards/region=1/rack=0/shard=4").is_dir()
