import random
from collections import Counter

import pyarrow as pa
import pytest

from playcounts.llm.substring_dedup import longest_repeats, remove_repeated_passages
from playcounts.llm.tasks import windows
from tests.llm.corpora import (
    make_documents_df,
    make_document_rows,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tests.support import collect_rows


def brute_force(rows, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    ngram_counts = Counter(
        ngram for _, text, _ in rows for ngram in get_ngrams(split_words(text))
    )
    for doc_id, text, _ in rows:
        words = split_words(text)
        starts = (
            i for i, ngram in enumerate(get_ngrams(words)) if ngram_counts[ngram] > 1
        )
        covered = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(covered), *(
            word for i, word in enumerate(words) if i not in covered
        )


def assert_equals_brute_force(spark, rows, window, **options):
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, rows), window, **options
    )
    cleaned_rows = collect_rows(cleaned_df, "doc_id", "n_removed", "text")
    actual = Counter(
        (doc_id, n_removed, *split_words(text))
        for doc_id, n_removed, text in cleaned_rows
    )
    assert actual == Counter(brute_force(rows, window))


def generate_unique_words(prefix, count):
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_removes_duplicate_passages_and_keeps_near_matches(spark):
    exact = generate_unique_words("exact", 35)
    too_short = generate_unique_words("short", 34)
    overlap_words = generate_unique_words("half", 35).split()
    texts = [
        *(
            f"{generate_prose(20, 1)} {exact} {generate_prose(20, 2)}",
            exact.replace(" ", "\n\t"),
            exact.upper(),
        ),
        *(f"a {too_short} b", f"c {too_short} d"),
        *(
            " ".join(overlap_words),
            " ".join(overlap_words[:34]),
            " ".join(overlap_words[1:]),
        ),
        *(generate_unique_words("across", 20), generate_unique_words("documents", 20))
        * 2,
        f"{generate_unique_words('inner', 40)} between {generate_unique_words('inner', 40)}",
        *(
            "once " * 35,
            "twice " * 36,
            "hot " * 50_000,
            generate_prose(60_000, "long") + " " + exact,
        ),
    ]
    assert_equals_brute_force(
        spark, with_edge_case_rows(make_document_rows(texts)), 35, block_bytes=50_000
    )


@pytest.mark.parametrize(("window", "doublings"), [(1, 2), (13, 0), (13, 4)])
def test_dense_random_repeats_match_brute_force_across_blocks(spark, window, doublings):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(60)]
    rows = with_edge_case_rows(make_document_rows(texts))
    assert_equals_brute_force(spark, rows, window, doublings=doublings, block_bytes=300)


def test_preserves_remaining_text_layout_and_other_columns(spark):
    rows = make_document_rows(
        ["Title\n\nx y z\nend.", "  x y z", " untouched\ttext ", None]
    )
    documents = with_conflicting_columns(make_documents_df(spark, rows))
    cleaned_df = remove_repeated_passages(documents, window=3).orderBy("doc_id")
    assert cleaned_df.columns == [*documents.columns, "removed_spans", "n_removed"]
    assert collect_rows(cleaned_df, "text", "removed_spans", "spans") == [
        ("Title\n\nend.", [{"start": 1, "end": 4}], "spans"),
        ("", [{"start": 0, "end": 3}], "spans"),
        (" untouched\ttext ", [], "spans"),
        (None, [], "spans"),
    ]


def test_window_doubling_continues_until_no_candidates_remain(spark):
    texts = [
        generate_unique_words(f"of{size}-", size)
        for size in (3, 4, 15, 16, 40)
        for _ in range(2)
    ]
    lengths = longest_repeats(
        make_documents_df(spark, make_document_rows(texts)), shortest=4
    )
    assert [length for _, length in sorted(collect_rows(lengths))][::2] == [
        0,
        4,
        8,
        16,
        32,
    ]


def test_block_emits_one_lookup_for_a_repeated_window():
    block = windows.build_unigram_block(
        0, pa.array([1, 2]), pa.array(["hot " * 1_000] * 2)
    ).extended_to(9)
    lookup, local_repeats = windows.questions(
        block, buckets=100, name_bytes=8
    ).to_pylist()
    assert len(lookup["places"]) == windows.POSITION_BYTES
    assert len(local_repeats["places"]) == 2 * 992 * windows.POSITION_BYTES


def test_handles_empty_input_or_no_repeats(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
    assert_equals_brute_force(
        spark, make_document_rows([None, "", generate_prose(100, 1)]), 35
    )
