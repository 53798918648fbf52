"""Test embedding deduplication against all-pairs comparison: exact at full recall, and nearly complete otherwise."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from scorebook.llm import embedding_dedup, queries
from scorebook.llm.embedding_dedup import (
    CellSettings,
    drop_similar_vectors,
    find_similar_vectors,
)
from scorebook.llm.vector_cells import fit_split
from scorebook.operators.frames import create_small_df
from tests.llm.support import CONFLICTING_COLUMN_NAMES
from tests.support.compare import assert_rows, read_table_rows

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_with_cosine(rng, vectors, cosine):
    """Return a random unit vector for each input vector, with exactly the given cosine similarity to it."""
    vectors, noise = l2_normalize(vectors), rng.normal(size=vectors.shape)
    return cosine * vectors + math.sqrt(1 - cosine**2) * l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True)
    )


def make_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )


def brute_force_dedup(vectors, ids=None):
    adjacency, components = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95, (
        ids := np.array(ids or range(len(vectors)))
    )
    while (
        (propagated := np.where(adjacency, components, ids.max()).min(axis=1))
        != components
    ).any():
        components = propagated
    columns = (
        ids.tolist(),
        (adjacency.sum(axis=1) - 1).tolist(),
        components.tolist(),
        (components == ids).tolist(),
    )
    return [
        dict(zip(("vec_id", "n_links", "component_id", "kept"), row))
        for row in zip(*columns)
    ]


@pytest.mark.parametrize(
    "cells",
    [
        CellSettings(recall=1, cell_rows=60),
        CellSettings(recall=1, cell_rows=400, block_rows=130),
        CellSettings(
            recall=1, cell_rows=60, fan_out=3, block_rows=90, max_broadcast_bytes=0
        ),
    ],
    ids=["whole cells", "tiles", "levels without a broadcast"],
)
def test_full_recall_matches_brute_force_on_duplicates_clusters_and_chain(spark, cells):
    rng = np.random.default_rng(1)
    dense_centre, sparse_centre, *chain = rng.normal(size=(3, 12))
    for _ in range(30):
        chain.append(make_vectors_with_cosine(rng, chain[-1], 0.96))
    clusters = [
        np.tile(dense_centre, (150, 1)),
        dense_centre + rng.normal(0, 0.16, (250, 12)),
        sparse_centre + rng.normal(0, 0.3, (150, 12)),
        chain,
    ]
    vectors = rng.permutation(np.vstack([*clusters, rng.normal(size=(300, 12))]))
    vectors *= rng.uniform(0.1, 9, (len(vectors), 1))
    assert_rows(
        find_similar_vectors(make_embeddings_df(spark, vectors), cells=cells),
        brute_force_dedup(vectors),
    )


@pytest.mark.parametrize(
    "cells, least",
    [(CellSettings(), 0.96), (CellSettings(fan_out=8, block_rows=400), 0.93)],
    ids=["one level", "two"],
)
def test_high_recall_and_no_false_positives_near_threshold(spark, cells, least):
    rng = np.random.default_rng(2)
    above, below = rng.normal(size=(2, 3000, 64))
    vectors = np.vstack(
        [
            above,
            make_vectors_with_cosine(rng, above, 0.950001),
            below,
            make_vectors_with_cosine(rng, below, 0.949999),
        ]
    ).astype(np.float32)
    result = (
        find_similar_vectors(make_embeddings_df(spark, vectors), cells=cells)
        .toArrow()
        .sort_by("vec_id")
    )
    n_links = result["n_links"].to_numpy()
    assert (
        n_links[:6000].mean() > least
        and n_links.max() == 1
        and not n_links[6000:].any()
    )
    assert (
        result["component_id"].to_numpy()[3000:6000]
        == np.arange(3000, 6000) - 3000 * n_links[:3000]
    ).all()


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    n_pairs = spark.sparkContext.accumulator(0)
    original_compare = embedding_dedup.compare_blocks
    vectors = np.vstack(
        [make_vectors_with_cosine(rng, np.ones((60_000, 16)), 0.999), -np.ones((1, 16))]
    )

    def count_and_compare(tile, n_left, threshold):
        n_pairs.add(int(n_left) * len(tile))
        return original_compare(tile, n_left, threshold)

    monkeypatch.setattr(embedding_dedup, "compare_blocks", count_and_compare)
    components = (
        find_similar_vectors(make_embeddings_df(spark, vectors))
        .groupBy("component_id", "n_links")
        .count()
    )
    assert (
        sorted(components.collect()) == [(0, 59_999, 60_000), (60_000, 0, 1)]
        and n_pairs.value < 200_000
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings")
    expected = brute_force_dedup(
        np.array([row["embedding"] for row in rows]), [row["vec_id"] for row in rows]
    )
    assert_rows(queries.similar_embeddings(spark, sample_dir), expected)


def test_handles_invalid_vectors_mixed_dimensions_and_duplicate_ids(
    spark, tiny_batches
):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, math.inf],
    ]
    singletons = [*invalid, [1.0, 1.0, 1.0], [-1.0, -1.0]]
    component_rows = [
        (-(2**63), [1e300, 1e300]),
        (20, [1e-320, 1e-320]),
        *[(21, [2.0, 2.1])] * 2,
        (21, [9.0, 0.0]),
    ]
    rows = [
        *enumerate(singletons),
        *component_rows,
        (30, [3.0]),
        (31, [5.0]),
        (None, [1.0, 1.0]),
    ]
    df = create_small_df(
        spark,
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows],
        EMBEDDINGS_SCHEMA,
    )
    df = df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "vector", "cell"], lit(1))
    )
    expected = [(vec_id, 2, -(2**63)) for vec_id in (-(2**63), 20, 21)] + [
        (30, 1, 30),
        (31, 1, 30),
    ]
    expected += [(vec_id, 0, vec_id) for vec_id in range(len(singletons))]
    assert sorted(find_similar_vectors(df).drop("kept").collect()) == sorted(expected)
    deduplicated = drop_similar_vectors(df)
    assert deduplicated.columns == df.columns and sorted(
        row.vec_id for row in deduplicated.collect()
    ) == [-(2**63), *range(9), 30]


def test_empty_input_returns_empty_result(spark):
    assert find_similar_vectors(create_small_df(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()


def test_centroids_are_the_mean_directions_of_their_cells():
    rng = np.random.default_rng(4)
    centres = np.eye(20)[rng.choice(3, 2000, p=[0.5, 0.3, 0.2])]
    split = fit_split(
        make_vectors_with_cosine(rng, centres, 0.99),
        n_cells=30,
        threshold=0.95,
        recall=0.98,
    )
    np.testing.assert_allclose(split.centroids, np.eye(20)[:3], atol=0.01)
