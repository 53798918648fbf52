"""Small synthetic corpora for the tests."""

import random
import re

from scorebook.operators.frames import create_small_df

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row size digest length fingerprint score label kept count place shard slot key order slice copies rate
    target block sheet node host path ids _salt""".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wä ño".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, n_words=120):
    """Generate lines of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice("the of and to in is that for".split())
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return "".join(
        generate_word() + (".\n" if i % 17 == 16 else " ") for i in range(n_words)
    ).strip()


def make_edge_case_rows():
    """Build rows with nulls, blanks, a very long text, exact and near duplicates, shared passages, ties and skew."""
    base = generate_prose(0, 600)
    passage = generate_prose(1, 60)
    texts = [
        *(
            None,
            "",
            " \t\n",
            None,
            "a",
            "Two  words",
            "two words",
            " ",
            "x y z\x1c",
            "a\x00b\x00",
            "😀 漢字 ΟΔΟΣ İ",
        ),
        *(
            base,
            base,
            base.replace(" ", "  "),
            base.replace(" ", "\x0b "),
            base.upper(),
            base + " more",
        ),
        *(
            generate_prose(2) + " " + passage,
            passage + "\r\n" + generate_prose(3),
            passage + " " + passage,
            "<s> ▁a </s> <|endoftext|>",
        ),
        *(
            "ha " * 300,
            "a" * 3000,
            "a" * 49,
            "a" * 50,
            "ab" * 400,
            "x" + " " * 70 + "y",
            "same line\n" * 30,
        ),
        generate_prose(4, 30_000),
        *[generate_prose(5, 40)] * 40,
        *[generate_prose(10 + n, 15 + 9 * n) for n in range(40)],
    ]
    ids = random.Random(1).sample(range(-20, 900), len(texts) - 2) + [
        -(2**63),
        2**63 - 1,
    ]
    sources = ["web", "web", "web", "books", "Zines", "é", "", None]
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": ("en", "de", None)[i % 3],
            "source": sources[i % len(sources)],
        }
        for i, (doc_id, text) in enumerate(zip(ids, texts))
    ]


def make_documents_df(spark, rows):
    return create_small_df(spark, rows, SCHEMA)


def make_numbered_rows(texts):
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
