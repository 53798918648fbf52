"""Column expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    avg,
    coalesce,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    split,
    struct,
    to_json,
    xxhash64,
)

from scorebook.operators.ordering import number_rows
from scorebook.sources.tables import staged

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(col("doc_id").isNotNull())


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping null ids and replacing null texts with empty strings."""
    return drop_null_ids(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols
    )


def wrap_in_struct(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest each row in a ``row`` struct so that ``extra_cols`` cannot collide with the caller's column names."""
    return drop_null_ids(docs).select(struct("*").alias("row"), *extra_cols)


def with_unique_doc_id(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct and add a unique ``doc_id`` to use as a join key for per-row results.

    The original ids are used if they are unique. Otherwise all rows are renumbered, ordered by id and content hash.
    """
    wrapped_df = wrap_in_struct(docs, col("doc_id").cast("long").alias("doc_id"))
    if wrapped_df.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return wrapped_df
    # The materialized sequence number lets even identical rows be distributed across tasks.
    tiebreakers = {
        "content": xxhash64(to_json("row")),
        "arrival": monotonically_increasing_id(),
    }
    with staged(wrapped_df.withColumns(tiebreakers), "arrivals") as staged_df:
        return number_rows(staged_df, ["doc_id", *tiebreakers]).select(
            "row", col("place").alias("doc_id")
        )


def words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, whose labels are never used for training."""
    return crc32(doc_id.cast("string").cast("binary")) % folds == 0


def training_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for non-null labels outside the holdout fold, averaged per document."""
    train_df = labels_df.filter(
        col(label_col).isNotNull() & ~is_held_out(col("doc_id"))
    )
    return train_df.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        avg(label_col).alias("label")
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by a hash of ``doc_id``."""
    return df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
