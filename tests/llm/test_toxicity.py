"""Test the label model on simulated labeling functions, and the toxicity classifier on held-out documents."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex

from scorebook.llm import queries
from scorebook.llm.label_model import fit_label_model
from scorebook.llm.lexicons import Lexicon, TokenizedBatch
from scorebook.llm.logistic import LinearClassifier
from scorebook.llm.toxicity import ToxicityModel, train_toxicity
from scorebook.llm.toxicity_voters import (
    PATTERNS,
    LABELING_FUNCTION_NAMES,
    apply_labeling_functions,
)
from scorebook.operators.frames import create_small_df
from tests.llm.support import make_documents_df, make_numbered_rows, generate_prose
from tests.support.compare import read_table_rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def is_held_out(doc_id):
    return zlib.crc32(b"%d" % doc_id) % 5 == 0


def make_synthetic_toxic_corpus(toxic_words):
    """Generate synthetic documents, appending four of ``toxic_words`` to every seventh one."""
    rng = random.Random(5)
    return make_numbered_rows(
        f"{generate_prose(i, 150)} {' '.join(rng.sample(toxic_words, 4)) * (i % 7 == 0)}"
        for i in range(420)
    )


def test_held_out_accuracy(spark, sample_dir):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert len(scores) == len(read_table_rows(sample_dir, "documents"))
    assert all(row.held_out == is_held_out(doc_id) for doc_id, row in scores.items())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scores.values()
    )
    labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if scores[row["doc_id"]].held_out
    ]
    false_positive_rate, recall = (
        np.mean(
            [scores[row["doc_id"]].predicted for row in labels if row["toxic"] == y]
        )
        for y in (0, 1)
    )
    assert false_positive_rate < 0.03 and recall > 0.75


def test_learns_synthetic_toxic_words_without_held_out_label_leakage(spark):
    docs_df = make_documents_df(
        spark,
        make_synthetic_toxic_corpus(
            [
                stem + suffix
                for stem in ("zxqor", "qzyrk")
                for suffix in ("", "a", "en", "ish")
            ]
        ),
    )

    def train_and_score(held_out_label):
        labels = [
            {
                "doc_id": i,
                "toxic": held_out_label if is_held_out(i) else int(i % 7 == 0),
            }
            for i in range(200)
        ]
        return dict(
            train_toxicity(docs_df, create_small_df(spark, labels, LABELS_SCHEMA))
            .score(docs_df)
            .collect()
        )

    scores = train_and_score(0)
    assert scores == train_and_score(1)
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == set(
        range(0, 420, 7)
    )


def test_weak_supervision_learns_words_unknown_to_labeling_functions(spark):
    docs_df = make_documents_df(
        spark,
        make_synthetic_toxic_corpus(
            ["idiot", "moron", "fool", "jerk", "zxqor", "qzyrk"]
        ),
    )
    model = train_toxicity(docs_df, create_small_df(spark, [], LABELS_SCHEMA))
    # This synthetic threat contains no lexicon word and resembles nothing in the training corpus.
    threat = f"{generate_prose(998)} I will kill you."
    unseen_df = make_documents_df(
        spark,
        make_numbered_rows(
            [
                generate_prose(999),
                f"{generate_prose(999)} Zxqor, qzyrk! zxqor qzyrk",
                None,
                threat,
            ]
        ),
    )
    assert [
        row.score >= 0.5 for row in model.score(unseen_df).orderBy("doc_id").collect()
    ] == [False, True, False, True]
    scores = dict(
        model.score(
            make_documents_df(
                spark,
                make_numbered_rows(["", "Take out the trash", "Trash. Can you not?"]),
            )
        ).collect()
    )
    assert scores[0] == scores[1] < scores[2]


def test_learns_toxic_bigrams_of_non_toxic_words(spark):
    # Both endings are synthetic and contain the same words, in a different order.
    endings = ["qzyrk zxqor, grawp vlupf", "zxqor qzyrk, vlupf grawp"]
    docs_df = make_documents_df(
        spark,
        make_numbered_rows(
            f"{generate_prose(i, 100)} {endings[i % 7 == 0]}" for i in range(420)
        ),
    )
    labels_df = create_small_df(
        spark,
        [{"doc_id": i, "toxic": int(i % 7 == 0)} for i in range(300)],
        LABELS_SCHEMA,
    )
    scores_df = train_toxicity(docs_df, labels_df).score(docs_df)
    assert {doc_id for doc_id, score in scores_df.collect() if score >= 0.5} == set(
        range(0, 420, 7)
    )


def test_known_bigram_replaces_unigrams_only_within_a_phrase():
    _, bigram_hash = TokenizedBatch(pa.array(["trash can"])).pairs()
    batch = TokenizedBatch(
        pa.array(["a TRASH-CAN", "trash. Can", "can trash ", "can", ""]), bigram_hash
    )
    in_lexicon = Lexicon.of_words(["trash"]).strengths(batch)[batch.kind] > 0
    assert batch.text[batch.hashes == bigram_hash].tolist() == [0] and batch.text[
        in_lexicon
    ].tolist() == [1, 2]
    assert batch.counts.tolist() == [3, 2, 2, 1, 0] and not len(
        TokenizedBatch(pa.array([""]), bigram_hash).hashes
    )


def test_scores_match_reference_implementation(spark):
    # The toxic words, their strengths and the model weights are all synthetic.
    strengths = {"zxqor": 0.5, "qzyrk": 2.0, "vlupf": 3.5, "grawp": 5.0}
    texts = [
        None,
        "Grawp! GRAWP",
        "oh, shut up",
        *[f"{generate_prose(n, 40 * n)} {'qzyrk vlupf ' * n} zxqor" for n in range(4)],
    ]
    texts.append(f"{generate_prose(9, 30_000)} grawp")
    term_hashes = dict(zip(strengths, TokenizedBatch(pa.array(list(strengths))).hashes))
    weights = np.random.default_rng(1).normal(0, 0.3, 98)

    def reference_score(text):
        tokens, features, bag_of_words = regex.findall(r"\w+", text), [], [0.0] * 64
        for min_strength in (1, 3, 4):
            hits = [word for word in tokens if strengths.get(word, 0) >= min_strength]
            density = len(hits) / max(len(tokens), 1)
            features += [
                len(matches) >= threshold
                for matches in (hits, set(hits))
                for threshold in (1, 2, 4)
            ]
            features += [
                min(max(2 * density / threshold - 1, 0), 1)
                for threshold in (0.004, 0.008, 0.016, 0.032)
            ]
        for word in term_hashes.keys() & tokens:
            bag_of_words[term_hashes[word] % 64] = min(5 / math.sqrt(len(tokens)), 1)
        features += bag_of_words + [
            bool(regex.search(pattern, text)) for pattern in PATTERNS.values()
        ]
        return 1 / (
            1
            + math.exp(
                1 - sum(weight * x for weight, x in zip(weights, features, strict=True))
            )
        )

    vocabulary = Lexicon.of(
        np.array(list(term_hashes.values())), np.array(list(strengths.values()))
    )
    scores_df = ToxicityModel(vocabulary, LinearClassifier(weights, -1.0), None).score(
        make_documents_df(spark, make_numbered_rows(texts))
    )
    assert dict(scores_df.collect()) == pytest.approx(
        {i: reference_score((text or "").lower()) for i, text in enumerate(texts)}
    )


def test_scores_all_edge_case_and_very_long_texts(spark, awkward_dir):
    scores = queries.toxicity_scores(spark, awkward_dir).collect()
    assert len(scores) == len(read_table_rows(awkward_dir, "documents")) and all(
        0 <= row.score <= 1 for row in scores
    )


def test_tokenization_matches_regex_and_distinguishes_similar_long_words():
    long_words = " ".join(
        "a" * 40 + middle + "a" * 40 for middle in ("", "a", "b", "c", "b")
    )
    texts = [
        long_words,
        "Été—ÉTÉ «ΟΔΟΣ» x😀y",
        "漢字、漢字。ab漢",
        "字",
        "",
        generate_prose(1, 30_000),
    ]
    pattern = r"(?=(\p{Han}{1,2})).|([[\p{L}\p{M}\p{N}]--\p{Han}]+)"
    matches_per_text = [
        regex.findall(pattern, text.lower(), regex.V1) for text in texts
    ]
    expected = [
        (i, "".join(groups))
        for i, matches in enumerate(matches_per_text)
        for groups in matches
    ]
    word_ids = {
        word: word_id
        for word_id, word in enumerate(dict.fromkeys(word for _, word in expected))
    }
    batch = TokenizedBatch(pa.array(texts))
    assert list(zip(batch.text, batch.kind)) == [
        (i, word_ids[word]) for i, word in expected
    ]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng, n_samples = np.random.default_rng(3), 60_000
    y_true = rng.random(n_samples) < 0.3
    vote_rates = np.array([[0.05, 0.1, 0.02, 0.3, 0.7], [0.7, 0.6, 0.5, 0.5, 0.1]])
    votes = rng.random((n_samples, 5)) < vote_rates[y_true.astype(int)]
    votes = np.column_stack([votes, votes[:, 3] ^ (rng.random(n_samples) < 0.02)])
    polarity = np.array([1, 1, 1, 1, 0, 1])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan), polarity)

    accuracies = [
        np.mean(y_true[votes[:, lf_index]] == label)
        for lf_index, label in enumerate(polarity)
    ]
    assert model.accuracies(polarity) == pytest.approx(accuracies, abs=0.06)
    assert np.argwhere(np.triu(model.correlations(), 1) > 0.2).tolist() == [[3, 5]]
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true)
        > np.mean((votes @ (2 * polarity - 1) > 0) == y_true) + 0.1
    )


def test_labeling_functions_match_whole_words_case_insensitively():
    # Synthetic abusive phrases written for this test.
    expected = {
        "": [],
        "«IDIOT»": ["english_insults"],
        "idiotypic": [],
        "You are such a joke": ["name_calling"],
        "Cabrón…": ["spanish_insults"],
        "oh, shut up": ["dismissal"],
        "f**k": ["masked_swearing"],
    }
    votes = apply_labeling_functions(
        TokenizedBatch(pa.array(list(expected))), Lexicon.of_words([])
    )
    static_start = LABELING_FUNCTION_NAMES.index("english_insults")
    fired = [
        [
            name
            for name, vote in zip(
                LABELING_FUNCTION_NAMES[static_start:], row[static_start:]
            )
            if vote
        ]
        for row in votes
    ]
    assert fired == list(expected.values())
