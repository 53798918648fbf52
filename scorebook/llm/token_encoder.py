"""Batch text encoding with a ``tokenizers`` model, using a per-word cache to avoid re-encoding repeated words."""

import json
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scorebook.llm.batches import PieceCache, lengths_to_offsets, unpack_column

# Latin letters except U+0130, whose lowercase form ends in a combining dot that merges with trailing punctuation.
_WORD_AND_MARKS = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ſ]+)(?P<marks>[.,;:!?]*)$"
# Normalizer and pre-tokenizer steps known to process each word independently, as they appear in tokenizer JSON.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
_PROBE_TEXT = (
    " It's  two\tWords,\n\nthen\r\n3 .\x0b\x0cMORE unbelievabilities?! Été; Straße... "
)


class TokenEncoder:
    """Encodes each text to the same token ids as the underlying tokenizer, followed by ``end_id``.

    Many tokenizers discard whitespace and case, and split letters from punctuation. If both the config and a probe
    text confirm that this one does, texts are encoded word by word with caching; otherwise they are encoded whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = (
            np.uint16
            if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else np.uint32
        )
        self._words, self._parts = PieceCache(self._encode_words), PieceCache(
            self._encode_parts
        )
        passes_probe = self._encode_by_word(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == self._ids(_PROBE_TEXT)
        self._by_word = passes_probe and _supports_per_word_encoding(
            json.loads(tokenizer_json)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the start offset of each text."""
        if self._by_word:
            ids, offsets = self._encode_by_word(texts.cast(pa.string()))
        else:
            ids, offsets = unpack_column(
                _pack_id_lists(map(self._ids, texts.to_pylist())), np.int32
            )
        return np.insert(ids.astype(self._dtype), offsets[1:], self._end_id), offsets[
            :-1
        ] + np.arange(len(texts))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        ids, offsets = unpack_column(self._words.lookup(words.flatten()), np.int32)
        return ids, offsets[lengths_to_offsets(pc.list_value_length(words).to_numpy())]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(words, _WORD_AND_MARKS).flatten()
        letters = pc.if_else(
            pc.ascii_is_alpha(letters), pc.ascii_lower(letters), letters
        )
        ids = self._parts.lookup(
            pa.concat_arrays([pc.coalesce(letters, words), punctuation.fill_null("")])
        ).cast(pa.binary())
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        """Encode word parts, skipping normalization and pre-tokenization for lowercase ASCII words, which need neither."""
        tokenize = self._tokenizer.model.tokenize
        return _pack_id_lists(
            (
                [token.id for token in tokenize(part)]
                if part.isascii() and part.isalpha()
                else self._ids(part)
            )
            for part in parts.to_pylist()
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _supports_per_word_encoding(config: dict) -> bool:
    """Check that all preprocessing steps are supported and no added token can span words or match inside a plain word."""
    normalizer, pre_tokenizer = (
        config[name] or {} for name in ("normalizer", "pre_tokenizer")
    )
    steps = [
        *normalizer.get("normalizers", [normalizer]),
        *pre_tokenizer.get("pretokenizers", [pre_tokenizer]),
    ]
    all_supported = all(
        any(supported.items() <= step.items() for supported in _WORD_LEVEL_NORMALIZERS)
        for step in steps
    )
    return all_supported and all(
        re.fullmatch(r"[<\[]\S+", token["content"]) for token in config["added_tokens"]
    )


def _pack_id_lists(id_lists: Iterable[list[int]]) -> pa.Array:
    return pa.array((array("i", ids).tobytes() for ids in id_lists), pa.binary())
