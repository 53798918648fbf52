"""Rule-based quality filtering: threshold rules compiled into a single projection of built-in functions.

Requires no shuffle and no UDFs. Words are delimited by ASCII whitespace, and only lines that contain a word are
counted. A null, empty or blank text has no words, so all its metrics are 0 and it is rejected as too short.
Each row, including duplicates, is evaluated independently in O(n log n) time for n words.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from scorebook.functions.nested import let
from scorebook.llm import corpus


class Rule(NamedTuple):
    """Inclusive bounds on ``measure``, which names one of ``COUNT_METRICS`` or ``RATIO_METRICS``.

    The rule is skipped for documents with fewer than ``from_words`` words, where ratios are mostly noise.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


BASE_RULES = (
    Rule("too_short", "n_words", least=20),
    Rule("repeated_passages", "repeat_word_ratio", most=0.3),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "mean_word_length", least=2.0, most=15.0),
    Rule("symbols", "symbol_ratio", most=0.1),
    Rule("shouting", "capital_word_ratio", most=0.4),
    Rule("stuttering", "echo_word_ratio", most=0.3),
    Rule("few_letters", "letterless_word_ratio", most=0.4),
    Rule("few_stop_words", "stop_word_ratio", least=0.02, from_words=50),
    Rule("repeated_lines", "dup_line_ratio", most=0.5),
    Rule("bullet_lines", "bullet_line_ratio", most=0.9),
    Rule("cut_off_lines", "ellipsis_line_ratio", most=0.5),
)

COUNT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_letterless_words",
    "n_capital_words",
    "n_echo_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "capital_word_ratio": ("n_capital_words", "n_words"),
    "echo_word_ratio": ("n_echo_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on are as with be by at this from or an not have
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an
    le la les de des du un une et en est que qui dans pour pas sur au avec ce il ne se par
    el la los las de del que y en un una por con no es se su para al lo como más
    """.split())

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_LETTERLESS_WORD_PATTERN = r"[\x20\x09-\x0D][^\p{L}\x20\x09-\x0D]++(?!\p{L})"
_UPPERCASE_WORD_PATTERN = r"[\x20\x09-\x0D]\p{Lu}{2,}+(?!\p{Ll})"
_BULLET_PATTERN = r"^\s*[-*•‣◦]\s"
_WINDOW_WORDS = 8


def judge_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNT_METRICS``, ``RATIO_METRICS``, ``failed_rules`` names and ``kept`` flag."""
    return corpus.texts(docs).select(
        "doc_id", inline(array(evaluate_rules(col("text"), rules, stop_words)))
    )


def drop_rejected(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, preserving all input columns."""
    return corpus.drop_null_ids(docs).filter(
        evaluate_rules(corpus.text_or_empty(), rules, stop_words)["kept"]
    )


def evaluate_rules(
    text: Column, rules: Sequence[Rule] = RULES, stop_words: Iterable[str] = STOP_WORDS
) -> Column:
    """Compile the rules into a single struct expression over a non-null text column."""
    if unknown := {rule.measure for rule in rules} - {*COUNT_METRICS, *RATIO_METRICS}:
        raise ValueError(f"unknown measures: {sorted(unknown)}")

    def apply_rules(counts: Column) -> Column:
        metrics = {name: counts[name] for name in COUNT_METRICS}
        for name, (numerator, denominator) in RATIO_METRICS.items():
            metrics[name] = coalesce(
                try_divide(counts[numerator], counts[denominator]), lit(0.0)
            )
        violations = [
            when(_violates_rule(rule, metrics), lit(rule.name)) for rule in rules
        ]
        failed_rules = F.filter(
            array(*violations).cast("array<string>"), lambda name: name.isNotNull()
        )
        columns = {
            **metrics,
            "failed_rules": failed_rules,
            "kept": size(failed_rules) == 0,
        }
        return struct(*[value.alias(name) for name, value in columns.items()])

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(corpus.WORD_PATTERN))
    parsed = struct(
        text.alias("text"), corpus.words(text).alias("words"), lines.alias("lines")
    )
    return let(
        let(
            parsed,
            lambda p: _compute_counts(p["text"], p["words"], p["lines"], stop_words),
        ),
        apply_rules,
    )


def _violates_rule(rule: Rule, metrics: dict[str, Column]) -> Column:
    value = metrics[rule.measure]
    below_min = lit(False) if rule.least is None else value < rule.least
    above_max = lit(False) if rule.most is None else value > rule.most
    return (metrics["n_words"] >= rule.from_words) & (below_min | above_max)


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Iterable[str]
) -> Column:
    stop_word_forms = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )
    padded = concat(lit(" "), text)
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_word_forms))),
        "n_letterless_words": regexp_count(padded, lit(_LETTERLESS_WORD_PATTERN)),
        "n_capital_words": regexp_count(padded, lit(_UPPERCASE_WORD_PATTERN)),
        "n_echo_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
    }
    return struct(*[counts[name].cast("long").alias(name) for name in COUNT_METRICS])


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window (word n-gram) that occurs more than once.

    In most texts all window hashes are distinct, so the sort is skipped. Otherwise the actual words are compared.
    """
    n_windows = size(words) - (_WINDOW_WORDS - 1)
    starts = sequence(lit(1), n_windows)
    hashes = F.slice(_window_hashes(words, _WINDOW_WORDS), 1, n_windows)
    windows = transform(
        starts,
        lambda i: struct(
            concat_ws(" ", F.slice(words, i, _WINDOW_WORDS)).alias("text"),
            i.alias("at"),
        ),
    )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["text"].isin(
                get(sorted_windows, i - 1)["text"], get(sorted_windows, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["at"])

    def count_covered_words(dup_starts: Column) -> Column:
        new_words = transform(
            dup_starts,
            lambda pos, i: F.least(pos - get(dup_starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(new_words, lit(0), lambda acc, x: acc + x)

    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            let(let(sort_array(windows), find_duplicate_starts), count_covered_words)
        )
    )


def _window_hashes(words: Column, width: int) -> Column:
    """Hash the ``width``-word window at each position by recursively combining the hashes of its two halves."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word))

    def combine_halves(halves: Column) -> Column:
        return zip_with(
            halves,
            F.slice(halves, width // 2 + 1, size(halves)),
            lambda a, b: xxhash64(a, b),
        )

    return let(_window_hashes(words, width - width // 2), combine_halves)
