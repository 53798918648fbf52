"""Test that the backtracking encoder produces the same token IDs as SentencePiece's merge-based encoder."""

import hashlib
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import queries
from scorebook.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_documents,
    encode_documents,
)
from tests.llm.support import make_documents_df, make_numbered_rows, generate_prose
from tests.support.compare import assert_rows


@pytest.fixture(scope="module")
def model_path():
    return queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def coder(model_path):
    return SentencePieceCodec(Path(model_path).read_bytes())


def test_digests_match_sentencepiece(spark, corpus_dir, documents, library):
    def compute_digests(row):
        ids = library.encode(row["text"], add_eos=True)
        texts = {
            "ids_sha256": " ".join(map(str, ids)),
            "decoded_sha256": library.decode(ids),
        }
        digests = {
            name: hashlib.sha256(text.encode()).hexdigest()
            for name, text in texts.items()
        }
        return {"doc_id": row["doc_id"], "n_tokens": len(ids), **digests}

    result_df = queries.sentence_piece_round_trip(spark, corpus_dir)
    assert_rows(
        result_df.select(*compute_digests(documents[0])),
        map(compute_digests, documents),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(" ▁\n\taeinrst.-=é漢", max_size=80) | st.text(), max_size=4))
def test_encode_matches_sentencepiece_on_arbitrary_text(coder, library, texts):
    assert coder.encode(pa.array(texts, pa.string()), add_end=False).to_pylist() == [
        library.encode(t) for t in texts
    ]


def test_encode_matches_sentencepiece_when_greedy_matching_fails(coder, library):
    rng = random.Random(1)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    texts = [
        "".join(rng.choices(pieces, k=30)).replace("▁", rng.choice(["", " "]))
        for _ in range(400)
    ]
    texts += pieces + [
        unit * count
        for unit in (" ", "-", "a", "ab", "*")
        for count in (*range(70), 5000)
    ]
    assert coder.encode(pa.array(texts), add_end=False).to_pylist() == library.encode(
        texts
    )


def test_peak_memory_is_bounded_for_text_without_whitespace(coder, library):
    text = "".join(
        random.Random(2).choices(["the", "re", "in", "at", "on", "er"], k=50_000)
    )
    tracemalloc.start()
    ids = coder.encode(pa.array([text]), add_end=False)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ids.to_pylist() == [library.encode(text)] and peak_bytes < 25 * len(text)


def test_chunked_decode_of_long_sequences_matches_sentencepiece(coder, library):
    rng = random.Random(3)
    id_lists = [
        library.encode(
            "".join(rng.choices([" a", "  ", "𝔸", "ꙮ"], k=90_000)), add_eos=True
        )
    ]
    id_lists += [
        rng.choices(range(300), k=200_000),
        [library.eos_id()] * 40_000 + library.encode("late start"),
    ]
    assert coder.decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == library.decode(id_lists)


def test_encode_decode_round_trip(spark, model_path):
    texts = ["", "  two  spaces ", "tab\tand\nline 😀", generate_prose(1)]
    decoded_df = decode_documents(
        encode_documents(
            make_documents_df(spark, make_numbered_rows(texts)),
            model_path,
            add_end=False,
        ),
        model_path,
    )
    assert [row.text for row in decoded_df.orderBy("doc_id").collect()] == texts
