import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playcounts.llm.exact_dedup import (
    Chunker,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    make_documents_df,
    make_document_rows,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tests.support import collect_multiset, collect_rows

LONG_TEXT = generate_prose(40_000, "long")
ROWS = with_edge_case_rows(
    make_document_rows(
        [
            *("a b", "ab", "a  b", "a\n\tb", "b a", "AB", "a\u00a0b"),
            *(
                LONG_TEXT,
                LONG_TEXT.replace(" ", "  "),
                LONG_TEXT + "x",
                "x" + LONG_TEXT,
                LONG_TEXT,
            ),
            *(generate_prose(50, seed % 7) for seed in range(30)),
        ]
    )
)
COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def group_duplicates(rows):
    groups = defaultdict(list)
    for row in rows:
        groups["".join(split_words(row[1]))].append(row)
    for group in groups.values():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
    return groups


def brute_force(rows):
    return Counter(
        (
            row[0],
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, group in group_duplicates(rows).items()
        for rank, row in enumerate(group)
    )


def test_duplicate_groups_and_retained_rows_match_brute_force(spark):
    assert collect_multiset(
        find_exact_duplicates(make_documents_df(spark, ROWS)), *COLUMNS
    ) == brute_force(ROWS)


@pytest.mark.usefixtures("at_either_size")
def test_chunk_hash_collisions_do_not_cause_false_duplicates(spark):
    rows = [row for row in ROWS if len(row[1] or "") < 1_000]
    colliding_chunker = Chunker(
        4, 16, 1, digest=lambda chunk: F.pmod(F.xxhash64(chunk), F.lit(2))
    )
    result_df = find_exact_duplicates(
        make_documents_df(spark, rows), chunker=colliding_chunker
    )
    assert collect_multiset(result_df, *COLUMNS) == brute_force(rows)


def test_chunking_is_lossless_and_insertion_changes_few_chunks(spark):
    texts = [LONG_TEXT, "inserted 🎵 " + LONG_TEXT, "z" * 20_000, "音楽" * 5_000]
    chunked_df = make_documents_df(spark, make_document_rows(texts)).select(
        "doc_id", Chunker().chunks(F.col("text"))
    )
    chunks = dict(collect_rows(chunked_df))
    assert [b"".join(chunks[doc_id]).decode() for doc_id in range(4)] == texts
    assert all(
        256 <= len(chunk) <= 8_192
        for doc_chunks in chunks.values()
        for chunk in doc_chunks[:-1]
    )
    assert len(chunks[0]) > 30
    assert len(set(chunks[1]) - set(chunks[0])) <= len(chunks[0]) // 10


def test_deduplication_preserves_columns_and_keeps_one_row_per_group(spark):
    documents_df = with_conflicting_columns(make_documents_df(spark, ROWS))
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    expected = Counter((*group[0], "kept") for group in group_duplicates(ROWS).values())
    assert collect_multiset(deduped_df, "doc_id", "text", "source", "kept") == expected


def test_supports_custom_normalization(spark):
    documents_df = make_documents_df(spark, make_document_rows(["Ab", "aB", "a b"]))
    result_df = find_exact_duplicates(documents_df, normalize=F.lower)
    assert dict(collect_rows(result_df, "doc_id", "keep_id")) == {0: 0, 1: 0, 2: 2}


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0
