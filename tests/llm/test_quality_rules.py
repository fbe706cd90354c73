import random
import re
from collections import Counter

import pytest

from playcounts.llm.quality_rules import Threshold, apply_quality_rules
from tests.llm.corpora import (
    make_documents_df,
    make_document_rows,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tests.support import collect_multiset, create_df, collect_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = generate_prose(200, "clean")


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    starts = [i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1]
    covered = {start + offset for start in starts for offset in range(3)}
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "#", "<é>", " ", " ", "\n", "\t"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)
    ]
    long_texts = [
        generate_prose(100_000, "long"),
        "again " * 100_000,
        "x" * 500_000,
        " " * 500_000 + "x",
    ]
    rows = with_edge_case_rows(
        make_document_rows(
            ["a a a", "a a a a", "a b c a b c", *random_texts, *long_texts]
        )
    )
    result_df = apply_quality_rules(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    actual = collect_multiset(
        result_df, "doc_id", *(f"quality.counts.{name}" for name in COUNT_COLUMNS)
    )
    assert actual == Counter((doc_id, *brute_force(text)) for doc_id, text, _ in rows)


def test_each_quality_defect_fails_only_its_own_rule(spark):
    lines = CLEAN_TEXT.split("\n")
    # Synthetic low-quality texts, one per rule. All but the first derive from the same clean text.
    failing_texts = {
        "n_words": generate_prose(49, "short"),
        "mean_word_length": CLEAN_TEXT + " " + "x" * 2_000,
        "symbol_ratio": re.sub(r"\w{5,}", r"\g<0>#", CLEAN_TEXT),
        "capital_ratio": re.sub(r"\w{5,}", lambda match: match[0].upper(), CLEAN_TEXT),
        "stop_word_ratio": " ".join(
            word for word in split_words(CLEAN_TEXT) if len(word) > 5
        ),
        "repeat_word_ratio": " ".join(split_words(CLEAN_TEXT) * 2),
        "duplicate_line_ratio": CLEAN_TEXT + "\nmenu" * 30,
        "bullet_line_ratio": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
    }
    result_df = apply_quality_rules(
        make_documents_df(
            spark, make_document_rows([CLEAN_TEXT, *failing_texts.values()])
        )
    )
    verdicts = collect_rows(
        result_df.orderBy("doc_id"), "quality.kept", "quality.failed"
    )
    assert verdicts == [(True, []), *((False, [name]) for name in failing_texts)]


def test_thresholds_are_inclusive(spark):
    documents = make_documents_df(
        spark, make_document_rows([None, "a", "a b", "a b c", "a b c d"])
    )
    result_df = apply_quality_rules(documents, [Threshold("n_words", low=2, high=3)])
    assert collect_multiset(result_df.filter("quality.kept"), "doc_id") == Counter(
        [(2,), (3,)]
    )
    assert apply_quality_rules(documents, []).filter("quality.kept").count() == 5


def test_plan_is_single_projection_without_shuffle_or_python_udfs(spark, samples):
    documents = spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
    plan = get_executed_plan(apply_quality_rules(documents))
    assert plan.count("Project") == 1
    assert not re.search("Exchange|Python|Arrow|Generate", plan)


def test_threshold_rejects_unknown_metric():
    with pytest.raises(ValueError, match="metric must be one of"):
        Threshold("beauty", low=1)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(apply_quality_rules(create_df(spark, [], "text STRING"))) == []
