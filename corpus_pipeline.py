"""Training corpus pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back as the next
stage's ``docs``, so losing an executor recomputes at most part of one stage. Every stage except the last preserves
its input columns. Rows without a ``doc_id`` are dropped, null text is treated as empty, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from scorebook.llm.exact_dedup import drop_exact_duplicates
from scorebook.llm.mixing import mix_sources
from scorebook.llm.quality_rules import drop_rejected
from scorebook.llm.queries import SOURCE_WEIGHTS, encode_with_digests
from scorebook.llm.simhash import drop_near_duplicates
from scorebook.session import new_scratch_path
from scorebook.sources.tables import read_table, write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including all rows with null or empty text."""
    return drop_rejected(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of 4-gram SimHashes linked by Hamming distance <= 4."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample sources to their target weights. Each row appears up to three times and keeps its original id."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode_sentence_pieces(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Encode every row, including duplicates, and decode it again to compute the audit digests."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_to_target_weights),
    ("sentencepiece", encode_sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to a new folder under ``output_dir``."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
