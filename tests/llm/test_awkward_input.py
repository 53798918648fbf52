"""Test that operators and stages handle empty tables, null ids, duplicate rows and conflicting column names."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit

import corpus_pipeline
from scorebook.llm import (
    mixing,
    quality_rules,
    queries,
    sharding,
    site_quality,
    token_files,
)
from scorebook.llm.exact_dedup import find_exact_duplicates
from scorebook.llm.repeated_passages import remove_repeated_passages
from scorebook.llm.simhash import find_near_duplicates
from scorebook.llm.toxicity import train_toxicity
from scorebook.session import new_scratch_path
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    generate_prose,
)

ROWS = [
    *[{"doc_id": 1, "text": generate_prose(1), "source": "a"}] * 3,
    {"doc_id": 2, "text": generate_prose(2), "source": "a"},
    {"doc_id": 3},
    {"text": generate_prose(3), "source": "b"},
    {},
]


def labels(docs):
    return docs.select("doc_id").withColumns(
        {"toxic": col("doc_id") % 2, "quality": expr("nullif(doc_id, 2) % 3")}
    )


def through_token_files(docs):
    output_dir = new_scratch_path(docs.sparkSession, "tokens")
    token_files.write_token_files(
        docs,
        queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE),
        output_dir,
        end_id=1,
    )
    return token_files.read_token_documents(docs.sparkSession, output_dir)


def through_quality_classifier(docs):
    classifier = site_quality.train_quality_classifier(docs, labels(docs))
    return site_quality.score_quality(docs, classifier, col("source"), col("lang"))


DOCUMENT_OPERATORS = {
    "toxicity": lambda docs: train_toxicity(docs, labels(docs)).score(docs),
    "exact duplicates": find_exact_duplicates,
    "quality classifier": through_quality_classifier,
    "mixture": lambda docs: mixing.plan_mixture(docs, queries.SOURCE_WEIGHTS),
    "token files": through_token_files,
    "sentence pieces": queries.encode_with_digests,
    "repeated passages": remove_repeated_passages,
    "near duplicates": find_near_duplicates,
    "quality rules": quality_rules.judge_documents,
    "shards": lambda docs: sharding.assign_shards(
        docs, sharding.even_topology(3)
    ).select("row.doc_id", "slot"),
}
EXPECTED_SURVIVOR_COUNTS = {
    "quality_rules": {1: 3, 2: 1},
    "exact_dedup": {1: 1, 2: 1, 3: 1},
    "simhash_near_dedup": {1: 1, 2: 1, 3: 1},
    "mix_sources": {1: 3, 2: 1},
}


@pytest.fixture(params=["awkward", "empty"])
def docs(request, spark, tmp_path):
    df = make_documents_df(spark, ROWS if request.param == "awkward" else [])
    df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "a.b"], lit("mine"))
    ).write.parquet(f"{tmp_path}/docs")
    return spark.read.parquet(f"{tmp_path}/docs")


@pytest.mark.parametrize("name", DOCUMENT_OPERATORS)
def test_operator_returns_one_row_per_input_row_with_non_null_id(docs, name):
    result = DOCUMENT_OPERATORS[name](docs).drop("source", "host", "path").collect()
    assert Counter(row.doc_id for row in result) == (
        {} if docs.isEmpty() else {1: 3, 2: 1, 3: 1}
    )
    assert not any(
        value is None or value != value or value == "mine"
        for row in result
        for value in row
    )


@pytest.mark.parametrize("name", EXPECTED_SURVIVOR_COUNTS)
def test_stage_preserves_schema_and_row_values(spark, docs, name):
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    input_rows = docs.collect()
    output_rows = result.collect()
    assert result.dtypes == docs.dtypes and all(
        row in input_rows for row in output_rows
    )
    assert Counter(row.doc_id for row in output_rows) == (
        EXPECTED_SURVIVOR_COUNTS[name] if input_rows else {}
    )


@pytest.mark.parametrize("name", ["exact_dedup", "simhash_near_dedup"])
def test_dedup_keeps_one_row_per_text_when_ids_are_reused(spark, as_if_large, name):
    seeds = [(5, 1), (5, 2), (5, 3), (5, 3), (1, 1), (9, 2)]
    docs = make_documents_df(
        spark,
        [{"doc_id": doc_id, "text": generate_prose(seed)} for doc_id, seed in seeds],
    )
    output_rows = (
        dict(corpus_pipeline.STAGES)[name](spark, docs, "")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(output_rows) == sorted(
        [(1, generate_prose(1)), (5, generate_prose(2)), (5, generate_prose(3))]
    )


@pytest.mark.parametrize("name", ["exact duplicates", "quality rules", "shards"])
def test_plan_has_no_python_udfs_rdds_or_cross_joins(spark, name, capsys):
    DOCUMENT_OPERATORS[name](make_documents_df(spark, ROWS)).explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
