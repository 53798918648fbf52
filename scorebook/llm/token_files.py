"""Arrow IPC files of fixed-length token sequences, for memory-mapped random access during training.

Documents are encoded in ascending ``doc_id`` order, each followed by an end token, and packed into sequences.
Each task writes one file of record batches, with a footer that enables random access. Each sequence has:

- ``input_ids``: a fixed-size list of unsigned 16-bit token ids, or 32-bit for larger vocabularies;
- ``attention_mask``: a fixed-size list of booleans, false for the padding in a file's last sequence;
- ``doc_ids`` and ``doc_starts``: the ids and start offsets of the documents that begin in the sequence.

The ``manifest`` table is written last and lists only files from successful task attempts.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorebook.llm import corpus
from scorebook.llm.batches import WorkerLocalModel, slice_batches, lengths_to_offsets
from scorebook.llm.token_encoder import TokenEncoder
from scorebook.operators.ordering import running_totals
from scorebook.sources.files import qualify_path
from scorebook.sources.tables import staged, write_table

_FILE_SCHEMA = (
    "part int, file string, n_documents long, n_tokens long, n_sequences long"
)
_BATCH_TOKENS = 1 << 19


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    path: str,
    end_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize ``docs`` into a new directory and return its manifest: one row per file, with its global token offset.

    A null or empty text is encoded as just ``end_id``. Duplicate rows are written consecutively. ``path`` must be
    on a file system accessible to both Spark and PyArrow.
    """
    encoder = WorkerLocalModel(
        docs.sparkSession,
        TokenEncoder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        end_id,
    )
    output_dir = qualify_path(docs.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        encoded = (
            (batch["doc_id"].to_numpy(), *encoder.get().encode(batch["text"]))
            for batch in slices
        )
        sequence_batches = _iter_sequence_batches(encoded, sequence_length)
        if (first_batch := next(sequence_batches, None)) is not None:
            partition_id = TaskContext.get().partitionId()
            file_name = f"sequences/part-{partition_id:06}-{uuid.uuid4().hex}.arrow"
            counts = _write_file(
                f"{output_dir}/{file_name}",
                first_batch.schema,
                chain([first_batch], sequence_batches),
            )
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "file": [file_name],
                    **counts,
                }
            )

    sorted_df = (
        corpus.texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    with staged(
        sorted_df.mapInArrow(write_partition, _FILE_SCHEMA), "token-files"
    ) as files_df:
        cumulative_df = running_totals(files_df, ["part"], {"start": col("n_tokens")})
        return write_table(
            cumulative_df.withColumn("start", col("start") - col("n_tokens")),
            f"{path}/manifest",
        )


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the global token offset, excluding padding. ``ids`` is binary, with four little-endian bytes per id.
    """
    input_dir = qualify_path(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{input_dir}/{entry['file']}") as file:
                yield from file.documents(entry["start"])

    manifest_df = spark.read.parquet(f"{path}/manifest")
    repartitioned_df = manifest_df.repartition(
        corpus.get_shuffle_partitions(manifest_df)
    )
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, path: str):
        filesystem, fs_path = _resolve_filesystem(path)
        is_local = isinstance(filesystem, pyarrow.fs.LocalFileSystem)
        self._source = (
            pa.memory_map(fs_path) if is_local else filesystem.open_input_file(fs_path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._batch_rows = int(self._reader.schema.metadata[b"sequences_per_batch"])

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return (
            last_index * self._batch_rows + self._reader.get_batch(last_index).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence, both as views of the file."""
        batch_index, row_index = divmod(range(len(self))[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self, start_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield the documents reassembled from the file's sequences. ``start_offset`` is the file's global token offset."""
        doc_ids, doc_chunks = [], []
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            ids = (
                batch["input_ids"]
                .flatten()
                .filter(batch["attention_mask"].flatten())
                .to_numpy()
                .astype("<u4")
            )
            row_indices = pc.list_parent_indices(batch["doc_starts"]).to_numpy()
            starts = (
                row_indices * batch["input_ids"].type.list_size
                + batch["doc_starts"].flatten().to_numpy()
            )
            continuation, *new_chunks = np.split(ids, starts)
            if doc_chunks:
                doc_chunks[-1].append(continuation)
            doc_ids += batch["doc_ids"].flatten().to_pylist()
            doc_chunks += [[chunk] for chunk in new_chunks]
            num_complete = len(doc_chunks) - (
                batch_index + 1 < self._reader.num_record_batches
            )
            blobs = pa.array(
                [b"".join(chunks) for chunks in doc_chunks[:num_complete]], pa.binary()
            )
            offsets = start_offset + lengths_to_offsets(
                pc.binary_length(blobs).to_numpy() // 4
            )
            columns = {
                "start": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": blobs,
            }
            yield pa.record_batch(
                {"doc_id": pa.array(doc_ids[:num_complete], pa.int64()), **columns}
            )
            doc_ids, doc_chunks, start_offset = (
                doc_ids[num_complete:],
                doc_chunks[num_complete:],
                offsets[-1],
            )


def _iter_sequence_batches(
    encoded: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], sequence_length: int
) -> Iterator[pa.RecordBatch]:
    """Pack (doc ids, token ids, start offsets) chunks into fixed-size batches of sequences. The last may be smaller."""
    batch_rows = max(1, _BATCH_TOKENS // sequence_length)
    batch_tokens = batch_rows * sequence_length
    doc_ids = np.empty(0, np.int64)
    ids = np.empty(0, np.uint16)
    starts = np.empty(0, np.int64)
    for chunk_doc_ids, chunk_ids, chunk_starts in encoded:
        doc_ids = np.append(doc_ids, chunk_doc_ids)
        starts = np.append(starts, chunk_starts + len(ids))
        ids = np.append(ids, chunk_ids)
        while len(ids) >= batch_tokens:
            num_docs = np.searchsorted(starts, batch_tokens)
            yield _build_record_batch(
                doc_ids[:num_docs],
                ids[:batch_tokens],
                starts[:num_docs],
                sequence_length,
                batch_rows,
            )
            doc_ids = doc_ids[num_docs:]
            ids = ids[batch_tokens:]
            starts = starts[num_docs:] - batch_tokens
    if len(ids):
        yield _build_record_batch(doc_ids, ids, starts, sequence_length, batch_rows)


def _build_record_batch(
    doc_ids: np.ndarray,
    ids: np.ndarray,
    starts: np.ndarray,
    sequence_length: int,
    batch_rows: int,
) -> pa.RecordBatch:
    padded_ids = np.pad(ids, (0, -len(ids) % sequence_length))
    list_offsets = pa.array(
        np.searchsorted(starts, np.arange(0, len(padded_ids) + 1, sequence_length)),
        pa.int32(),
    )
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(padded_ids, sequence_length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(
            np.arange(len(padded_ids)) < len(ids), sequence_length
        ),
        "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
        "doc_starts": pa.ListArray.from_arrays(
            list_offsets, (starts % sequence_length).astype(np.int32)
        ),
    }
    return pa.record_batch(columns, metadata={"sequences_per_batch": str(batch_rows)})


def _write_file(
    path: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> dict[str, list[int]]:
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    num_docs = num_tokens = num_sequences = 0
    with filesystem.open_output_stream(fs_path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
            num_docs += len(batch["doc_ids"].values)
            num_tokens += batch["attention_mask"].values.true_count
            num_sequences += batch.num_rows
    return {
        "n_documents": [num_docs],
        "n_tokens": [num_tokens],
        "n_sequences": [num_sequences],
    }


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return pyarrow.fs.LocalFileSystem(), str(
            Path(path.removeprefix("file:")).absolute()
        )
    return pyarrow.fs.FileSystem.from_uri(path)
