"""Exact deduplication with a heavy-hitter split, in DataFrame functions only.

Texts are equal when they are identical without their ASCII white space. Of equal texts, the row with the most
code points stays, then the one with the smallest ``doc_id``. Null, empty and blank texts form one group.

A Misra-Gries summary names the few digests that may be frequent. Their counts and winners are verified and
broadcast, so their rows are settled where they are read. Only the remaining digests are shuffled.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    length,
    lit,
    min_by,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    unhex,
    when,
    xxhash64,
)

from scorebook.llm import corpus
from scorebook.operators.frames import broadcast_if_small
from scorebook.sources.tables import materialize_to_scratch

DEFAULT_COUNTERS = 998
_BLOCK_ROWS = 1_000_000
_FAN_IN = 256


def find_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the SHA-256 ``digest``.

    Repeats of a row each count in ``group_size`` and share its verdict. ``counters`` bounds the broadcast, and
    never changes the result.
    """
    prints = _materialise_fingerprints(docs)
    marked = prints.join(
        broadcast(find_heavy_hitters(prints, counters)), "digest", "left"
    )
    heavy = marked.filter(col("keep_id").isNotNull())
    rest = marked.filter(col("keep_id").isNull()).select(*prints.columns)
    return heavy.unionByName(rest.join(_group_by_digest(rest), "digest")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Exactly one row of each group of equal texts, with all its columns. Only digests are shuffled to find them.

    Rows that share a ``doc_id`` are each judged by their own text, and reruns choose the same one among equals.
    """
    rows = corpus.with_unique_doc_id(docs)
    found = find_exact_duplicates(rows.select("doc_id", "row.text"), counters)
    losers = materialize_to_scratch(
        found.filter(~col("kept")).select("doc_id"), "losers"
    )
    return rows.join(broadcast_if_small(losers), "doc_id", "left_anti").select("row.*")


def find_heavy_hitters(prints: DataFrame, counters: int) -> DataFrame:
    """The exact size and winner of each digest on over 1 / (``counters`` + 1) of the rows: ``counters`` at most."""
    n_rows = prints.count()
    blocks = max(corpus.get_shuffle_partitions(prints), math.ceil(n_rows / _BLOCK_ROWS))
    candidates = misra_gries(prints, counters, blocks).select("digest")
    groups = _group_by_digest(prints.join(broadcast(candidates), "digest", "left_semi"))
    return materialize_to_scratch(
        groups.filter(col("group_size") > n_rows // (counters + 1)), "heavy-digests"
    )


def misra_gries(
    prints: DataFrame, counters: int, blocks: int, fan_in: int = _FAN_IN
) -> DataFrame:
    """At most ``counters`` digests, with a ``count`` that is short by at most 1 / (``counters`` + 1) of all rows.

    This is the mergeable form (Agarwal et al., 2012): blocks of rows are summarised, and the summaries are added
    and decremented again, ``fan_in`` at a time, until one is left.
    """
    block = pmod(xxhash64("doc_id"), lit(blocks))
    summaries = _merge_and_decrement(
        prints.select(block.alias("block"), "digest", lit(1).alias("count")), counters
    )
    while blocks > 1:
        blocks = math.ceil(blocks / fan_in)
        summaries = _merge_and_decrement(
            summaries.withColumn("block", col("block") % blocks), counters
        )
    return summaries.drop("block")


def _merge_and_decrement(counts: DataFrame, counters: int) -> DataFrame:
    """Add up each block's counts, and lower them all by the first count for which there is no counter."""
    block = Window.partitionBy("block")
    overflow = F.max(when(col("place") > counters, col("count")).otherwise(0)).over(
        block
    )
    return (
        counts.groupBy("block", "digest")
        .agg(F.sum("count").alias("count"))
        .withColumn("place", row_number().over(block.orderBy(desc("count"))))
        .filter(col("place") <= counters + 1)
        .select("block", "digest", (col("count") - overflow).alias("count"))
        .filter(col("count") > 0)
    )


def _fingerprint_columns() -> list[Column]:
    text = corpus.text_or_empty()
    digest = unhex(sha2(regexp_replace(text, corpus.WHITESPACE_PATTERN, ""), 256))
    return [
        col("doc_id").cast("long").alias("doc_id"),
        length(text).alias("length"),
        digest.alias("digest"),
    ]


def _materialise_fingerprints(docs: DataFrame) -> DataFrame:
    return materialize_to_scratch(
        corpus.drop_null_ids(docs).select(*_fingerprint_columns()), "text-digests"
    )


def _group_by_digest(prints: DataFrame) -> DataFrame:
    # Length and id in one decimal, rather than a struct, keep this a hash aggregate that needs no sort.
    rank = col("doc_id").cast("decimal(20,0)") - col("length") * lit("1e20").cast(
        "decimal(21,0)"
    )
    return prints.groupBy("digest").agg(
        min_by("doc_id", rank).alias("keep_id"), count("*").alias("group_size")
    )
