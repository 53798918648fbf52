"""Test that token files store the reference tokenizer's IDs in order and support zero-copy random access."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scorebook.llm import queries
from scorebook.llm.batches import PieceCache
from scorebook.llm.token_encoder import TokenEncoder
from scorebook.llm.token_files import TokenFile, read_token_documents, write_token_files
from tests.llm.support import (
    make_edge_case_rows,
    make_documents_df,
    make_numbered_rows,
    generate_prose,
)
from tests.support.compare import assert_rows


def encode_with_reference_tokenizer(
    rows, tokenizer_file=queries.WORD_TOKENIZER_FILE, end_id=1
):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_file))
    start = 0
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        ids = np.array(
            [
                *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
                end_id,
            ],
            "<u4",
        ).tobytes()
        yield {
            **row,
            "start": start,
            "n_tokens": len(ids) // 4,
            "ids": ids,
            "ids_crc32": zlib.crc32(ids),
        }
        start += len(ids) // 4


def test_documents_round_trip_across_multiple_files(
    spark, corpus_dir, documents, as_if_large
):
    index_df = queries.token_file_index(spark, corpus_dir)
    assert index_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert_rows(index_df, encode_with_reference_tokenizer(documents))


def test_supports_whitespace_preserving_tokenizer_and_ids_over_16_bits(spark, tmp_path):
    rows = make_edge_case_rows()
    tokenizer_file = "byte_bpe_50k.json"
    output_dir = f"{tmp_path}/a folder"
    write_token_files(
        make_documents_df(spark, rows),
        queries.get_tokenizer_path(tokenizer_file),
        output_dir,
        end_id=70_000,
        sequence_length=7,
    )
    (tmp_path / "a folder/sequences/part-000000-left-by-a-lost-task.arrow").write_bytes(
        b"cut off"
    )
    assert_rows(
        read_token_documents(spark, output_dir),
        encode_with_reference_tokenizer(rows, tokenizer_file, 70_000),
    )


def test_random_access_across_batches_is_zero_copy(spark, tmp_path):
    rows = make_numbered_rows(
        [generate_prose(1), "1 2 3 " * 400_000, generate_prose(2)]
    )
    tokenizer_path = queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    (entry,) = write_token_files(
        make_documents_df(spark, rows),
        tokenizer_path,
        str(tmp_path),
        1,
        sequence_length=1000,
    ).collect()
    expected = list(encode_with_reference_tokenizer(rows))
    assert_rows(read_token_documents(spark, str(tmp_path)), expected)

    all_ids = np.frombuffer(b"".join(row["ids"] for row in expected), "<u4")
    with TokenFile(f"{tmp_path}/{entry.file}") as token_file:
        assert (len(token_file), entry.n_tokens, entry.n_documents) == (
            -(-len(all_ids) // 1000),
            len(all_ids),
            3,
        )
        for index in (len(token_file) - 1, 0, 523, 524, 1100):
            bytes_before = pa.total_allocated_bytes()
            ids, mask = token_file[index]
            assert (
                pa.total_allocated_bytes() <= bytes_before
                and not ids.flags.owndata
                and len(ids) == len(mask) == 1000
            )
            assert (
                ids[mask.to_pylist()].tolist()
                == all_ids[1000 * index :][:1000].tolist()
            )


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(7)
    fragments = [
        *"aAJIsSſéÉßİΣ7.,!?'-< \t\n\x0b\x1c\x85\xa0\u030c\u0307\u2003漢",
        "'s",
        "'LL",
        "the",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    encoder = TokenEncoder(
        Path(queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE)).read_text(
            encoding="utf-8"
        ),
        1,
    )
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(4000)
        ]
        texts += [
            f"{rng.choice('aA')}{chr(code_point)}!" for code_point in range(0x250)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [
            doc_tokens.astype("<u4").tobytes()
            for doc_tokens in np.split(ids, offsets[1:])
        ]
        assert actual == [
            row["ids"]
            for row in encode_with_reference_tokenizer(make_numbered_rows(texts))
        ]


@pytest.mark.parametrize(
    "max_bytes, expected", [(0, "abcbac"), (59, "abcac"), (1 << 20, "abc")]
)
def test_cache_is_cleared_when_full(max_bytes, expected):
    cache_misses = []
    cache = PieceCache(
        lambda uncached: cache_misses.extend(uncached.to_pylist())
        or uncached.cast(pa.binary()),
        max_bytes,
    )
    for pieces in (["a", "b", "a"], ["c", "b"], ["a", "c", ""]):
        assert cache.lookup(pa.array(pieces)).to_pylist() == [
            piece.encode() for piece in pieces
        ]
    assert cache_misses == list(expected)


def test_added_tokens_match_reference_tokenizer():
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )
    text = "zorblax in new york"
    tokenizer.add_tokens(["zorblax", "new york"])
    ids, _ = TokenEncoder(tokenizer.to_str(), 1).encode(pa.array([text]))
    assert (
        ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        and len(ids) == 4
    )
