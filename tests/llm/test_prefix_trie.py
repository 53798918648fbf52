"""Test the prefix trie against a brute-force reference at several band heights. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from scorebook.llm.prefix_trie import number_turns, build_prefix_trie
from scorebook.operators.frames import create_small_df
from tests.llm.support import CONFLICTING_COLUMN_NAMES, generate_prose, words
from tests.support.compare import assert_rows

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def make_edge_case_turns():
    """Build conversations that branch at every depth, with duplicates, gaps, ties, nulls and near-identical turns."""
    rng, conversations = random.Random(5), [[]]
    turns = [("user", "hi"), ("user", "hi "), ("userh", "i"), (None, None), ("", "")]
    turns += [("bot", "a b\tc"), ("bot", generate_prose(1, 9000))]
    for _ in range(70):
        base = rng.choice(conversations[-8:])
        conversations.append(
            base[: len(base) - rng.randrange(3)]
            + rng.choices(turns, k=rng.randrange(4))
            or turns[:1]
        )
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-30, 200), 68)]
    rows = [
        {
            "conv_id": conv_id,
            "turn": 3 * i - 4 if i else None,
            "role": role,
            "text": text,
        }
        for conv_id, conversation in zip(ids, conversations[1:])
        for i, (role, text) in enumerate(conversation)
    ]
    rows += rows[-9::4] + [row | {"role": "a tie"} for row in rows[5::40]]
    return rng.sample(rows, len(rows))


def sha256_of_ids(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force_trie(rows, turnless=()):
    conversations = defaultdict(tuple, dict.fromkeys(turnless, ()))
    ids_by_prefix = defaultdict(list)
    filled_rows = [
        row | {"role": row["role"] or "", "text": row["text"] or ""} for row in rows
    ]
    for row in sorted(
        filled_rows,
        key=lambda row: (
            row["turn"] is not None,
            row["turn"],
            row["role"],
            row["text"],
        ),
    ):
        conversations[row["conv_id"]] += ((row["role"], row["text"]),)
    for conv_id, conversation in conversations.items():
        for depth in range(len(conversation) + 1):
            ids_by_prefix[conversation[:depth]].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    n_words = {node: len(words(node[-1][1])) if node else 0 for node in ids_by_prefix}
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        yield {
            "conv_id": min(ids),
            "depth": len(node),
            "parent_conv_id": min(ids_by_prefix[node[:-1]]) if node else None,
            "n_convs": len(ids),
            "n_children": parents.count(node),
            "n_leaves": len(set(subtree) - set(parents)),
            "saved_tokens": sum(
                (len(ids_by_prefix[other]) - 1) * n_words[other] for other in subtree
            ),
            "ends_sha256": sha256_of_ids(
                conv_id for conv_id in ids if conversations[conv_id] == node
            ),
            "words": n_words[node],
        }


@pytest.fixture(scope="module")
def numbered(spark):
    turns_df = create_small_df(
        spark, [*make_edge_case_turns(), {"text": "no conversation"}], TURNS_SCHEMA
    )
    return number_turns(
        turns_df.withColumns(
            dict.fromkeys(
                [*CONFLICTING_COLUMN_NAMES, "depth", "words", "parent"], lit(1)
            )
        )
    )


@pytest.mark.parametrize("band_height", [1, 3, 32])
def test_nodes_match_brute_force(
    spark, as_if_large, tiny_batches, numbered, band_height
):
    expected = list(brute_force_trie(make_edge_case_turns(), turnless=[1000, 999]))
    assert max(node["depth"] for node in expected if node["n_convs"] > 1) > 6
    empty_convs_df = create_small_df(
        spark,
        [{"conv_id": conv_id} for conv_id in (1000, 999, 999, None)],
        "conv_id BIGINT",
    )
    assert_rows(build_prefix_trie(numbered, empty_convs_df, band_height), expected)


def test_handles_many_duplicates_and_very_long_conversation(spark, as_if_large):
    duplicates_df = spark.range(1, 30_001).select(
        col("id").alias("conv_id"), lit(0).alias("turn")
    )
    long_conv_df = spark.range(30_000).select(lit(0), "id")
    turns_df = duplicates_df.union(long_conv_df).withColumns(
        {"role": lit("user"), "text": lit("good day")}
    )
    nodes_df = build_prefix_trie(number_turns(turns_df))
    assert nodes_df.count() == 30_001
    assert nodes_df.filter("depth IN (1, 2, 30000)").orderBy("depth").drop(
        "words"
    ).collect() == [
        (0, 1, 0, 30_001, 1, 1, 60_000, sha256_of_ids(range(1, 30_001))),
        (0, 2, 0, 1, 1, 1, 0, sha256_of_ids([])),
        (0, 30_000, 0, 1, 0, 1, 0, sha256_of_ids([0])),
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [dict(conv_id=4, turn=None, role=None, text=None)]],
    ids=["none", "one"],
)
def test_handles_empty_and_single_row_input(spark, rows):
    assert_rows(
        build_prefix_trie(number_turns(create_small_df(spark, rows, TURNS_SCHEMA))),
        brute_force_trie(rows),
    )
