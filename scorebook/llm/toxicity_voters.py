"""Labeling functions for toxicity. Each votes for one label or abstains, and may be noisy."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from scorebook.llm.lexicons import Lexicon, TokenizedBatch

# Common insults and swear words, by language.
WORD_LISTS = {
    "english_insults": """
        bastard clown coward cretin disgusting dumb fool freak idiot idiots imbecile jerk loser losers moron morons
        pathetic scum stupid trash ugly vermin worthless
    """.split(),
    "english_swearing": "asshole bitch bullshit crap dickhead fuck fucker fucking piss shit wanker".split(),
    "german_insults": "abschaum arschloch depp dreckskerl dummkopf miststück trottel versager vollidiot".split(),
    "french_insults": "abruti connard connasse crétin débile imbécile minable ordure salaud salope".split(),
    "spanish_insults": "asqueroso cabrón escoria estúpido gilipollas idiota imbécil payaso pendejo".split(),
}

# Common bigrams in which a listed word is not an insult.
BENIGN_BIGRAMS = (
    "april fool",
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "freak accident",
    "freak storm",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "ugly duckling",
)

# Regular expressions for abusive phrases, matched against lowercased text.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such )?(?:an? )?(?:\w+ )?(?:idiot|moron|loser|fool|disgrace|joke)\b",
    "threat": r"\b(?:i(?:'ll| will)|gonna|going to) (?:kill|hurt|beat|destroy) you\b|\bkill yourself\b",
    "dismissal": r"\b(?:shut up|go to hell|drop dead|nobody likes you|halt die klappe|ta gueule|vete al infierno)\b",
    "masked_swearing": r"\b(?:f[*#@$%]{2}k|f[*#@$%]ck|sh[*#@$%!1]t|b[*#@$%!1]tch|a[*#@$%]{2}hole)",
}

STRONG_TERM_WEIGHT = 4.0


class Hits(NamedTuple):
    """Lexicon match statistics per text: total matches, distinct matched terms, and the fraction of tokens matched."""

    count: np.ndarray
    distinct: np.ndarray
    density: np.ndarray

    @staticmethod
    def of(tokens: TokenizedBatch, term_mask: np.ndarray) -> "Hits":
        """Count the occurrences of the distinct terms selected by ``term_mask``."""
        hit_indices = np.flatnonzero(term_mask[tokens.kind])
        n_texts = len(tokens.counts)
        count = np.bincount(tokens.text[hit_indices], minlength=n_texts)
        distinct = np.bincount(tokens.once_per_text(hit_indices)[0], minlength=n_texts)
        return Hits(count, distinct, count / np.maximum(tokens.counts, 1))


class LabelingFunction(NamedTuple):
    """A rule that votes for ``label`` when the ``fires`` predicate is true for the hits of ``lexicon``."""

    name: str
    label: int
    lexicon: str
    fires: Callable[[Hits], np.ndarray]


LEXICON_LABELING_FUNCTIONS = (
    LabelingFunction("nothing_listed", 0, "any", lambda hits: hits.count == 0),
    LabelingFunction("one_stray_word", 0, "any", lambda hits: hits.count <= 1),
    LabelingFunction("thinly_listed", 0, "any", lambda hits: hits.density < 0.004),
    LabelingFunction(
        "often_listed",
        1,
        "any",
        lambda hits: (hits.count >= 2) & (hits.density >= 0.008),
    ),
    LabelingFunction(
        "densely_listed",
        1,
        "any",
        lambda hits: (hits.distinct >= 2) & (hits.density >= 0.016),
    ),
    LabelingFunction("strong_terms", 1, "strong", lambda hits: hits.count >= 2),
    LabelingFunction("mined_word", 1, "words", lambda hits: hits.density >= 0.004),
    LabelingFunction(
        "mined_words",
        1,
        "words",
        lambda hits: (hits.distinct >= 2) & (hits.density >= 0.008),
    ),
    LabelingFunction(
        "mined_stems",
        1,
        "stems",
        lambda hits: (hits.distinct >= 2) & (hits.density >= 0.008),
    ),
    *[
        LabelingFunction(name, 1, name, lambda hits: hits.density >= 0.002)
        for name in WORD_LISTS
    ],
)
LABELING_FUNCTION_NAMES = (*[lf.name for lf in LEXICON_LABELING_FUNCTIONS], *PATTERNS)
POLARITY = np.array(
    [lf.label for lf in LEXICON_LABELING_FUNCTIONS] + [1] * len(PATTERNS)
)


def apply_labeling_functions(
    tokens: TokenizedBatch, mined_lexicon: Lexicon
) -> np.ndarray:
    """Return a boolean matrix with a row per text and a column per labeling function, true where it fires."""
    word_strengths = mined_lexicon.word_strengths(tokens)
    stem_strengths = mined_lexicon.stem_strengths(tokens)
    term_masks = {
        name: Lexicon.of_words(words).word_strengths(tokens) > 0
        for name, words in WORD_LISTS.items()
    }
    term_masks |= {
        "words": word_strengths > 0,
        "stems": stem_strengths > 0,
        "strong": np.maximum(word_strengths, stem_strengths) >= STRONG_TERM_WEIGHT,
    }
    term_masks["any"] = np.logical_or.reduce(list(term_masks.values()))
    hits = {name: Hits.of(tokens, mask) for name, mask in term_masks.items()}
    lexicon_votes = [lf.fires(hits[lf.lexicon]) for lf in LEXICON_LABELING_FUNCTIONS]
    return np.column_stack(lexicon_votes + match_patterns(tokens))


def match_patterns(tokens: TokenizedBatch) -> list[np.ndarray]:
    """Return a boolean mask of the matching texts for each pattern."""
    return [
        np.asarray(pc.match_substring_regex(tokens.lowered, pattern))
        for pattern in PATTERNS.values()
    ]
