"""Shared streaming utilities: a file source, deduplication and an exactly-once micro-batch sink.

Every job returns a ``DataStreamWriter`` that is ready to start. It checkpoints to
``<output>/_progress``, so restarting it with the same output resumes the query.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from scorebook.sources.store import Store


def read_feed(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder. A backlog is processed in bounded micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def thin_repeats(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, as a map-side step before exact deduplication.

    Streaming deduplication shuffles every row, so without this all duplicates of a hot key would go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per key. No watermark is set, since duplicates can arrive arbitrarily late."""
    return thin_repeats(stream, keys).dropDuplicates(keys)


def store_sink(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, str], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Call ``process_batch(batch_df, batch_name)`` per micro-batch; it must commit that named batch to the store.

    Spark replays a micro-batch if the query stopped before checkpointing it. The batch name acts as an
    idempotency key, so batches already in the store are skipped.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        if store.has_batch(batch_name := f"stream-{batch_id}"):
            # Stateful operators commit their state only after their output has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, batch_name)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{store.root}/_progress"
    )
    return writer.foreachBatch(process_batch_once)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
