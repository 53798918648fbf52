"""Test that source mixtures meet their targets using exponentially tilted sampling rates."""

import math
import struct
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
import xxhash
from pyspark.sql.functions import sqrt

from scorebook.llm import mixing, queries
from tests.llm.support import make_edge_case_rows, make_documents_df, words


def compute_water_filling_targets(sizes):
    """Compute per-source targets as exact fractions, allocating in ascending order of size-to-weight ratio."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    remaining = Fraction(sum(sizes.values()))
    targets = {}
    for source in sorted(
        sorted_sources, key=lambda source: Fraction(sizes[source], weights[source])
    ):
        targets[source] = min(
            3 * sizes[source], remaining * weights[source] / sum(weights.values())
        )
        remaining -= targets[source]
        del weights[source]
    return targets


def find_rates_by_bisection(sizes, target):
    low, high = -50.0, 2.0
    for _ in range(100):
        tilt = (low + high) / 2
        rates = [
            math.exp(min(tilt * size, math.log(3))) if size else 0.0 for size in sizes
        ]
        low, high = (
            (tilt, high)
            if sum(rate * size for rate, size in zip(rates, sizes)) < target
            else (low, tilt)
        )
    return rates


def test_rates_and_copies_match_bisection_and_cumulative_rounding(spark, as_if_large):
    def hash_doc_id(row):
        return struct.unpack(
            ">q", xxhash.xxh64_digest(struct.pack("<q", row["doc_id"]), 42)
        )

    doc_sizes, sizes = defaultdict(dict), Counter()
    for row in sorted(
        make_edge_case_rows(),
        key=lambda row: (-len(words(row["text"])), hash_doc_id(row)),
    ):
        doc_sizes[row["source"]][row["doc_id"]] = len(words(row["text"]))
        sizes[row["source"]] += len(words(row["text"]))
    plan_df = mixing.plan_mixture(
        make_documents_df(spark, make_edge_case_rows()), queries.SOURCE_WEIGHTS
    )
    plan = {row.doc_id: row for row in plan_df.collect()}
    for source, target in compute_water_filling_targets(sizes).items():
        rounding_error = 0.0
        for doc_id, rate in zip(
            doc_sizes[source],
            find_rates_by_bisection(doc_sizes[source].values(), target),
        ):
            copies = math.floor(rounding_error + rate + 0.5)
            rounding_error += rate - copies
            assert (plan[doc_id].rate, plan[doc_id].copies) == (
                pytest.approx(rate, abs=1e-3),
                copies,
            )


def test_sources_meet_their_targets(spark, corpus_dir, documents):
    plan = {
        row.doc_id: row for row in queries.source_mixture(spark, corpus_dir).collect()
    }
    assert {doc_id: row.size for doc_id, row in plan.items()} == {
        row["doc_id"]: len(words(row["text"])) for row in documents
    }
    rows_by_source = defaultdict(list)
    for row in documents:
        rows_by_source[row["source"]].append(plan[row["doc_id"]])
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }

    for source, target in compute_water_filling_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and math.isclose(row.target, target)
            for row in rows
        )
        assert all(row.taken == row.copies * row.size for row in rows)
        assert all(abs(row.copies - row.rate) < 1 and row.copies <= 3 for row in rows)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            float(target), rel=2e-5
        )
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 1e-200 < row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mix_replicates_rows_as_planned_regardless_of_input_order(spark, as_if_large):
    rows = make_edge_case_rows()
    weights = {"web": 1, None: 2, "books": 0.5}
    plan = mixing.plan_mixture(
        make_documents_df(spark, rows), weights, budget=0.1
    ).collect()
    mixed = mixing.mix_sources(
        make_documents_df(spark, rows[::-1]).repartition(5), weights, budget=0.1
    ).collect()
    assert Counter(row.doc_id for row in mixed) == {
        row.doc_id: row.copies for row in plan if row.copies
    }
    assert {row.source for row in mixed} == weights.keys() and all(
        row.asDict() in rows for row in mixed
    )


def test_rows_with_duplicate_ids_are_sampled_per_source(spark, as_if_large):
    rows = [
        {"doc_id": 7, "text": f"page {n % 50}", "source": "web"} for n in range(300)
    ]
    rows += [{"doc_id": 7, "text": "a book", "source": "books"}] * 100
    mixed, mixed_reversed = (
        Counter(
            mixing.mix_sources(
                make_documents_df(spark, input_rows), {"web": 1, "books": 3}
            )
            .select("source", "text")
            .collect()
        )
        for input_rows in (rows, rows[::-1])
    )
    assert Counter(row.source for row in mixed.elements()) == {"web": 100, "books": 300}
    assert mixed == mixed_reversed


def collect_targets(spark, weights, caps, total):
    sources = spark.createDataFrame(
        list(zip(weights, caps)), "weight double, source_size long"
    )
    return [
        row.target
        for row in mixing.with_targets(sources, 1, total / sum(caps)).collect()
    ]


def test_excess_is_redistributed_until_no_cap_is_exceeded(spark):
    weights = [5.0, 2.0, 1.0, 0.0]
    assert collect_targets(spark, weights, [10, 40, 900, 900], 100) == [10, 40, 50, 0]
    assert collect_targets(spark, weights, [1, 0, 3, 900], 100) == [1, 0, 3, 0]
    with pytest.raises(ValueError, match="negative"):
        collect_targets(spark, [1.0, -1.0], [5, 5], 10)


def test_meets_targets_with_high_cardinality_and_skewed_sources(spark, as_if_large):
    rows = [
        (n, "word " * (1 + n * n % 37), f"host{n % 2000}" if n % 3 else None)
        for n in range(9000)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for row in mixing.plan_mixture(docs, queries.SOURCE_WEIGHTS).collect():
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        targets[row.source] = row.target
    assert len(targets) == 2001
    for source, target in compute_water_filling_targets(sizes).items():
        assert (
            math.isclose(targets[source], target)
            and abs(sampled_sizes[source] - target) <= 37
        )


def test_weights_can_be_derived_from_source_sizes(spark):
    rows = [
        (n, "one two three four", "small" if n < 10 else "large") for n in range(100)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(
        docs, lambda sources: sources.withColumn("weight", sqrt("source_size"))
    )
    assert Counter(row.source for row in mixed.collect()) == {"small": 25, "large": 75}
