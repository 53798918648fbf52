"""Backtracking encoder and decoder for SentencePiece byte-pair encoding (BPE) models.

A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair is compatible, meaning that
re-encoding the pair's characters yields the same two pieces. The encoder finds the longest piece at each position
with an Aho-Corasick automaton and accepts it if it is compatible with the previous piece. Otherwise it tries
shorter pieces or backtracks. A bitset records dead-end positions, which keeps the search linear.

The ids match those of the ``sentencepiece`` library, which supplies the vocabulary, normalizer and decoder.
"""

from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col

from scorebook.llm import corpus
from scorebook.llm.batches import (
    WorkerLocalModel,
    PieceCache,
    slice_batches,
    pack_column,
    unpack_column,
)
from scorebook.operators.frames import repartition_if_underparallelized

_NEG_INF = float("-inf")
_NO_PIECE = -1
_PAIR_CACHE_SIZE = 524_287
_IDS_PER_DECODE = 1 << 15


def encode_documents(
    docs: DataFrame, model_path: str, add_end: bool = True, decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, optionally adding the round-tripped text as ``decoded``.

    A null or empty text yields only the EOS id. Duplicate rows are each encoded. Encoding requires no shuffle.
    """
    codec = WorkerLocalModel(
        docs.sparkSession, SentencePieceCodec, Path(model_path).read_bytes()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": codec.get().encode(batch["text"], add_end),
            }
            yield pa.record_batch(
                {**columns, "decoded": codec.get().decode(columns["ids"])}
                if decoded
                else columns
            )

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return repartition_if_underparallelized(corpus.texts(docs)).mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``(doc_id, text)``. Null arrays are treated as empty; null ids are skipped."""
    codec = WorkerLocalModel(
        encoded.sparkSession, SentencePieceCodec, Path(model_path).read_bytes()
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.get().decode(batch["ids"])}
            )

    ids = array_compact(coalesce("ids", F.array())).cast("array<int>")
    cleaned = corpus.drop_null_ids(encoded).select(
        col("doc_id").cast("long"), ids.alias("ids")
    )
    return cleaned.mapInArrow(decode_batches, "doc_id long, text string")


class SentencePieceCodec:
    """Encodes and decodes texts one Arrow batch at a time."""

    def __init__(self, model: bytes):
        self._model = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            id_
            for id_ in range(len(processor))
            if not any(check(id_) for check in special_checks)
        ]
        self._id = {processor.id_to_piece(id_): id_ for id_ in normal_ids}
        self._score = {
            piece: processor.get_score(id_) for piece, id_ in self._id.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if (
            processor.unk_id() in self._byte_ids
            or not set("".join(self._id)) <= self._id.keys()
        ):
            raise ValueError(
                "the model needs byte fallback, and a piece for every character of its pieces"
            )

        self._automaton = ahocorasick.Automaton()
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        for piece in self._id:
            if self._merge(piece) == [piece]:
                self._automaton.add_word(piece, self._id[piece])
                data = list(piece.encode())
                self._joinable[data[:-1], data[1:]] = True
        self._automaton.make_automaton()

        # An out-of-vocabulary character is a one-character piece with the unknown id until byte fallback is applied.
        self._unknown = processor.unk_id()
        self._piece = processor.id_to_piece(list(range(len(processor))))
        self._length = [len(piece) if piece in self._id else 1 for piece in self._piece]
        self._shorter = [
            self._longest_proper_prefix(p) if p in self._id else _NO_PIECE
            for p in self._piece
        ]
        self._verdicts = array("q", [-1]) * _PAIR_CACHE_SIZE
        self._cache = PieceCache(
            lambda misses: pa.array(
                map(self._encode_stretch, misses.to_pylist()), pa.binary()
            )
        )

        sample_text = "".join(list(self._id)[:: max(1, len(self._id) // 200)])
        if self.encode(pa.array([sample_text]), add_end=False)[
            0
        ].as_py() != processor.encode(sample_text):
            raise ValueError("the model does not encode by merging")

    def encode(self, texts: pa.Array, add_end: bool) -> pa.ListArray:
        """Return the token ids of each text.

        No merge can span two bytes that are never adjacent in any piece. Texts are split at those boundaries into
        chunks, mostly words, and results are cached so that a repeated chunk is encoded once.
        """
        data, offsets = unpack_column(
            pa.array(map(self._model.normalize, texts.to_pylist()), pa.large_string())
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.ravel()[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = unpack_column(
            self._cache.lookup(pack_column(data, chunk_offsets).view(pa.string())),
            np.int32,
        )
        bounds = id_offsets[np.searchsorted(chunk_offsets, offsets)]
        if add_end:
            ids = np.insert(ids, bounds[1:], self._model.eos_id())
            bounds = bounds + np.arange(len(bounds))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.array(
            [self._decode_in_parts(row.values.to_numpy()) for row in ids], pa.string()
        )

    def _decode_in_parts(self, ids: np.ndarray) -> str:
        """Decode ids, splitting long lists at character boundaries because the library uses hundreds of bytes per id.

        The library strips a leading space, so later parts are decoded with a dummy prefix that is then removed.
        """
        if len(ids) <= _IDS_PER_DECODE:
            return self._model.decode(ids.tolist()) or ""
        is_char_start = ~np.isin(ids, self._byte_ids[0x80:0xC0])
        splits = [
            i + is_char_start[i : i + 4].argmax()
            for i in range(_IDS_PER_DECODE, len(ids), _IDS_PER_DECODE)
        ]
        parts: list[str] = []
        for start, end in pairwise([0, *splits, len(ids)]):
            prefix = [self._byte_ids[ord("a")]] * any(parts)
            parts.append(
                self._model.decode(prefix + ids[start:end].tolist())[len(prefix) :]
            )
        return "".join(parts)

    def _encode_stretch(self, chunk: str) -> bytes:
        pieces = self._backtrack(chunk)
        if self._unknown not in pieces:
            return pieces.tobytes()
        ids, pos = array("i"), 0
        for piece in pieces:
            ids.extend(
                [self._byte_ids[byte] for byte in chunk[pos].encode()]
                if piece == self._unknown
                else [piece]
            )
            pos += self._length[piece]
        return ids.tobytes()

    def _backtrack(self, chunk: str) -> array:
        """Find a chunk's BPE piece ids by backtracking. Only the longest match at each position is stored."""
        length = self._length
        next_prefix = self._shorter
        is_compatible = self._compatible
        longest_match = array("i", [self._unknown]) * len(chunk)
        for last_pos, piece in self._automaton.iter(chunk):
            longest_match[last_pos + 1 - length[piece]] = piece

        dead_ends = bytearray(len(chunk) // 8 + 1)
        pieces = array("i")
        pos = 0
        while pos < len(chunk):
            piece = longest_match[pos]
            while piece != _NO_PIECE:
                end = pos + length[piece]
                if not dead_ends[end >> 3] >> (end & 7) & 1 and (
                    not pieces or is_compatible(pieces[-1], piece)
                ):
                    pieces.append(piece)
                    pos = end
                    break
                piece = next_prefix[piece]
            else:
                dead_ends[pos >> 3] |= 1 << (pos & 7)
                pos -= length[pieces.pop()]
        return pieces

    def _compatible(self, left: int, right: int) -> int:
        """Check whether re-encoding two adjacent pieces yields the same pair. Recent results are cached."""
        pair_key = left * len(self._piece) + right
        cache_entry = self._verdicts[pair_key % _PAIR_CACHE_SIZE]
        if cache_entry >> 1 != pair_key:
            pair = [self._piece[left], self._piece[right]]
            cache_entry = pair_key << 1 | (
                self._unknown in (left, right) or self._merge("".join(pair)) == pair
            )
            self._verdicts[pair_key % _PAIR_CACHE_SIZE] = cache_entry
        return cache_entry & 1

    def _longest_proper_prefix(self, piece: str) -> int:
        prefixes = (piece[:end] for end in range(len(piece) - 1, 0, -1))
        return next(
            (self._id[prefix] for prefix in prefixes if prefix in self._automaton),
            _NO_PIECE,
        )

    def _merge(self, text: str) -> list[str]:
        """Apply BPE to the characters of ``text``, always merging the highest-scoring pair (leftmost on ties)."""
        get_score, parts = self._score.get, list(text)
        scores = [
            get_score(left + right, _NEG_INF) for left, right in zip(text, text[1:])
        ]
        while scores and (best_score := max(scores)) > _NEG_INF:
            i = scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i:
                scores[i - 1] = get_score(parts[i - 1] + parts[i], _NEG_INF)
            if i < len(scores):
                scores[i] = get_score(parts[i] + parts[i + 1], _NEG_INF)
        return parts
