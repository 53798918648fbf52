"""Toxicity scoring with weak supervision.

1. Labeling functions vote on every document, using fixed word lists, regex patterns, and unigrams and bigrams mined
   from the known labels.
2. A generative label model learns their accuracies and correlations from the vote patterns of the whole corpus.
3. Its posteriors provide soft labels for a sample of mostly unlabelled documents. These are used to select the
   vocabulary of a linear classifier and to train it, so it learns words that no labeling function covers.
4. The classifier scores every document from its text alone.

Labels of the held-out fold are never read, and its texts are excluded from all training samples.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, posexplode
from pyspark.sql.types import StructType

from scorebook.llm import corpus
from scorebook.llm.batches import slice_batches
from scorebook.llm.label_model import LabelModel, fit_label_model
from scorebook.llm.lexicons import (
    N_SIGNATURES,
    Lexicon,
    TokenizedBatch,
    mine_lexicon,
    mine_pairs,
)
from scorebook.llm.logistic import LinearClassifier, fit_logistic
from scorebook.llm.toxicity_voters import (
    BENIGN_BIGRAMS,
    PATTERNS,
    POLARITY,
    STRONG_TERM_WEIGHT,
    WORD_LISTS,
    Hits,
    apply_labeling_functions,
    match_patterns,
)
from scorebook.operators.frames import repartition_if_underparallelized
from scorebook.sources.tables import staged

_BASE_RATE = 0.05
_STRENGTH_TIERS = (1.0, 3.0, STRONG_TERM_WEIGHT)
_COUNT_THRESHOLDS = (1, 2, 4)
_DENSITY_THRESHOLDS = (0.004, 0.008, 0.016, 0.032)
_N_WORD_HASH_BUCKETS = 64
_N_LEXICON_FEATURES = (
    len(_STRENGTH_TIERS) * (2 * len(_COUNT_THRESHOLDS) + len(_DENSITY_THRESHOLDS))
    + _N_WORD_HASH_BUCKETS
)
# Patterns get a strong prior because the sample may have no matches. A match means toxic unless the data disagree.
_PRIOR_WEIGHTS = np.append(np.zeros(_N_LEXICON_FEATURES), np.full(len(PATTERNS), 9.0))
_LABELING_FUNCTION_BITS = 1 << np.arange(len(POLARITY))


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier, its vocabulary, and the label model that produced its training labels.

    The label model estimates the accuracy of each labeling function. ``pairs`` holds the bigrams that are treated as
    single tokens: the mined abusive ones and the benign ones.
    """

    vocabulary: Lexicon
    classifier: LinearClassifier
    label_model: LabelModel
    pairs: np.ndarray | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score`` in [0, 1]. Null or empty text scores as having no known terms."""
        vocabulary = self.vocabulary
        classifier = self.classifier

        def score_batch(tokens: TokenizedBatch) -> list:
            return [classifier.probability(_extract_features(tokens, vocabulary))]

        return _map_tokenized_text(
            repartition_if_underparallelized(corpus.texts(docs)),
            "score double",
            score_batch,
            self.pairs,
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_train_rows: int = 15_000,
) -> ToxicityModel:
    """Train a model on ``docs`` and binary ``labels``, which may be partial or empty. Null labels count as unknown.

    The lexicons and the classifier are fitted on at most ``max_train_rows`` labelled documents and as many unlabelled
    ones. The label model counts the votes on every row, including duplicates.
    """
    texts_df = corpus.texts(docs)
    labels_df = corpus.training_labels(labels, label)
    with staged(
        _sample_training_rows(texts_df, labels_df, max_train_rows), "toxicity-sample"
    ) as sample_df:
        with staged(
            _get_deduplicated_ids(repartition_if_underparallelized(sample_df)),
            "toxicity-originals",
        ) as deduplicated_ids:
            return _fit_toxicity_model(
                texts_df,
                repartition_if_underparallelized(sample_df).join(
                    broadcast(deduplicated_ids), "doc_id", "left_semi"
                ),
            )


def _fit_toxicity_model(texts_df: DataFrame, sample_df: DataFrame) -> ToxicityModel:
    labelled_df = sample_df.filter(col("label").isNotNull())
    examples_df = sample_df.drop("label")
    seed_lexicon = Lexicon.of_words(chain(*WORD_LISTS.values()), STRONG_TERM_WEIGHT)
    abusive_words = mine_lexicon(labelled_df)
    abusive_bigrams = mine_pairs(labelled_df, abusive_words | seed_lexicon)
    mined_lexicon = abusive_words | abusive_bigrams
    bigrams = np.union1d(
        abusive_bigrams.terms, TokenizedBatch(pa.array(BENIGN_BIGRAMS)).pairs()[1]
    )
    label_model = _fit_label_model(
        repartition_if_underparallelized(texts_df).join(
            broadcast(labelled_df.drop("text")), "doc_id", "left"
        ),
        mined_lexicon,
        bigrams,
    )

    def with_posterior(
        field_ddl: str, extract_field: Callable[[TokenizedBatch], np.ndarray | pa.Array]
    ) -> DataFrame:
        def compute_columns(tokens: TokenizedBatch) -> list:
            return [
                label_model.posterior(apply_labeling_functions(tokens, mined_lexicon)),
                extract_field(tokens),
            ]

        return _map_tokenized_text(
            examples_df, f"label double, {field_ddl}", compute_columns, bigrams
        )

    vocabulary = (
        mine_lexicon(with_posterior("text string", lambda tokens: tokens.lowered))
        | abusive_bigrams
        | seed_lexicon
    )
    features_df = with_posterior(
        "features array<double>", lambda tokens: _extract_features(tokens, vocabulary)
    )
    return ToxicityModel(
        vocabulary,
        fit_logistic(features_df, _PRIOR_WEIGHTS, _BASE_RATE),
        label_model,
        bigrams,
    )


def _sample_training_rows(
    texts_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    ids = (
        texts_df.select("doc_id")
        .filter(~corpus.is_held_out(col("doc_id")))
        .distinct()
        .join(labels_df, "doc_id", "left")
    )
    labelled_ids = corpus.bounded_sample(ids.filter(isnotnull("label")), max_rows)
    unlabelled_ids = corpus.bounded_sample(ids.filter(isnull("label")), max_rows)
    sample_df = texts_df.join(
        broadcast(labelled_ids.unionByName(unlabelled_ids)), "doc_id"
    )
    return sample_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def _get_deduplicated_ids(sample_df: DataFrame) -> DataFrame:
    """Return the ids that are the lowest in all their signature buckets. Duplicates would bias the mined lexicon."""
    signatures_df = _map_tokenized_text(
        sample_df.drop("label"),
        "signatures array<long>",
        lambda tokens: [tokens.signatures()],
    )
    exploded_df = signatures_df.select(
        "doc_id", posexplode("signatures").alias("seed", "hash")
    )
    min_ids = exploded_df.groupBy("seed", "hash").agg(F.min("doc_id").alias("doc_id"))
    return (
        min_ids.groupBy("doc_id")
        .count()
        .filter(col("count") == N_SIGNATURES)
        .select("doc_id")
    )


def _fit_label_model(
    df: DataFrame, mined_lexicon: Lexicon, bigrams: np.ndarray
) -> LabelModel:
    """Fit the label model on vote pattern counts collected to the driver.

    The number of patterns is bounded by the number of labeling functions, regardless of corpus size.
    """
    votes_df = _map_tokenized_text(
        df.drop("doc_id"),
        "votes long",
        lambda tokens: [
            apply_labeling_functions(tokens, mined_lexicon) @ _LABELING_FUNCTION_BITS
        ],
        bigrams,
    )
    vote_counts = (
        votes_df.groupBy("votes", F.round("label").alias("label")).count().toArrow()
    )
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes = vote_counts["votes"].to_numpy()[:, None] & _LABELING_FUNCTION_BITS > 0
    return fit_label_model(
        votes,
        vote_counts["count"].to_numpy(),
        vote_counts["label"].to_numpy(),
        POLARITY,
    )


def _extract_features(tokens: TokenizedBatch, vocabulary: Lexicon) -> np.ndarray:
    """Return saturating hit counts and densities per strength tier, a hashed bag of words, and pattern matches."""
    strengths = vocabulary.strengths(tokens)
    columns = []
    for tier in _STRENGTH_TIERS:
        hits = Hits.of(tokens, strengths >= tier)
        columns += [
            counts >= threshold
            for counts in (hits.count, hits.distinct)
            for threshold in _COUNT_THRESHOLDS
        ]
        columns += [
            np.clip(2 * hits.density / threshold - 1, 0, 1)
            for threshold in _DENSITY_THRESHOLDS
        ]
    text_ids, term_ids = tokens.once_per_text(
        np.flatnonzero((strengths > 0)[tokens.kind])
    )
    bag_of_words = np.zeros((len(tokens.counts), _N_WORD_HASH_BUCKETS))
    bag_of_words[text_ids, tokens.distinct[term_ids] % _N_WORD_HASH_BUCKETS] = (
        np.minimum(5 / np.sqrt(tokens.counts[text_ids]), 1)
    )
    return np.column_stack([*columns, bag_of_words, *match_patterns(tokens)])


def _map_tokenized_text(
    df: DataFrame,
    schema: str,
    compute_columns: Callable[[TokenizedBatch], list],
    bigrams: np.ndarray | None = None,
) -> DataFrame:
    """Tokenize ``text`` and replace it with the columns in ``schema``.

    ``compute_columns`` returns a 1-D array for each scalar column and a 2-D array for each array column.
    """
    passthrough_schema = df.drop("text").schema
    added_schema = StructType.fromDDL(schema)

    def to_arrow_array(values: np.ndarray | pa.Array) -> pa.Array:
        if getattr(values, "ndim", 1) == 1:
            return pa.array(values)
        return pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, values.shape[1], np.int32), values.ravel()
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            columns = [
                to_arrow_array(values)
                for values in compute_columns(TokenizedBatch(batch["text"], bigrams))
            ]
            yield pa.record_batch(
                [batch[name] for name in passthrough_schema.names] + columns,
                passthrough_schema.names + added_schema.names,
            )

    return df.mapInArrow(
        map_batches, StructType(passthrough_schema.fields + added_schema.fields)
    )
