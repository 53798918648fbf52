"""Test quality rule metrics against a pure-Python reference, and filter results against the labels."""

from collections import Counter

import pytest

from scorebook.llm import quality_rules, queries
from scorebook.llm.quality_rules import Rule
from tests.llm.support import (
    make_documents_df,
    make_numbered_rows,
    generate_prose,
    words,
)
from tests.support.compare import assert_rows, read_table_rows


def counts(row):
    tokens = words(row["text"])
    lines = [line for line in row["text"].split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in row["text"]),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def test_counts_match_reference(spark, corpus_dir, documents):
    result_df = queries.rule_verdicts(spark, corpus_dir)
    assert_rows(result_df.select(*counts(documents[0])), map(counts, documents))
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_keeps_high_quality_and_drops_low_quality_documents(spark, sample_dir):
    kept_by_id = dict(
        queries.rule_verdicts(spark, sample_dir)
        .filter("n_words >= 20")
        .select("doc_id", "kept")
        .collect()
    )
    confusion = Counter(
        (row["quality"], kept_by_id.get(row["doc_id"]))
        for row in read_table_rows(sample_dir, "labels")
    )
    assert (
        confusion[1, False] < 0.03 * confusion[1, True]
        and confusion[0, True] < 0.05 * confusion[0, False]
    )


def test_each_rule_flags_only_its_own_violation(spark):
    clean_words = words(generate_prose(1, 200))
    violations = {
        "too_short": generate_prose(1, 19),
        "repeated_passages": " ".join(clean_words * 2),
        "word_length": " ".join(
            word if len(word) < 4 else word * 9 for word in clean_words
        ),
        "symbols": " ".join(word + "#" * (len(word) > 4) for word in clean_words),
        "shouting": " ".join(clean_words).upper(),
        "stuttering": " ".join(f"{word} {word}" for word in clean_words),
        "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(clean_words)),
        "few_stop_words": " ".join(word + "z" for word in clean_words),
        "repeated_lines": "".join(
            f"{word} {clean_words[-i]}\nmenu\nhome\n"
            for i, word in enumerate(clean_words)
        ),
        "bullet_lines": "".join(
            f"- {' '.join(clean_words[i : i + 9])}\n" for i in range(0, 200, 9)
        ),
        "cut_off_lines": "".join(
            f"{' '.join(clean_words[i : i + 9])}... \n" for i in range(0, 200, 9)
        ),
    }
    assert list(violations) == [rule.name for rule in quality_rules.RULES]
    result_df = quality_rules.judge_documents(
        make_documents_df(
            spark, make_numbered_rows([" ".join(clean_words), *violations.values()])
        )
    )
    assert [row.failed_rules for row in result_df.orderBy("doc_id").collect()] == [
        [],
        *([name] for name in violations),
    ]


def test_custom_rules_use_inclusive_bounds_and_reject_unknown_metrics(spark):
    docs_df = make_documents_df(
        spark, make_numbered_rows(["a", "a b", "a b c", "a b c d"])
    )
    filtered_df = quality_rules.drop_rejected(
        docs_df, [Rule("length", "n_words", least=2, most=3)]
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2]
    with pytest.raises(ValueError, match="n_wrods"):
        quality_rules.drop_rejected(docs_df, [Rule("length", "n_wrods", least=2)])
