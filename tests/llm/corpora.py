"""Small corpora for the tests. All texts are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  padded\tand\x0bparted\x0cby\rall\nsix  ",
    "no\u00a0break and\u2003em\x1cseparator\x85spaces",
    "ÉCOLE école İstanbul Straße ΣΟΦΟΣ 音楽 🎵🎵 \x00 nul",
    "line\nline\n\n \nline\r\nline",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_key row_id salt slice copies kept size weight target rate tilt turn score quality "
    "spans chunk digest recipe fingerprint component mask bucket token lot group start length host"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_prose(num_words, seed):
    """Generate ``num_words`` words; about a third are stop words and the rest rarely repeat."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 1 / 3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(
            rng.choices(["an", "er", "th", "on", "re", "ing", "st", "ou"], k=4)
        )

    return " ".join(
        generate_word() + rng.choices(["", ",", ".\n"], [20, 2, 1])[0]
        for _ in range(num_words)
    )


def make_document_rows(texts):
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def with_edge_case_rows(rows):
    """Return ``rows`` plus edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    edge_case_rows = [
        (1_000_000 + index, text, None) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (2_000_000, generate_prose(60, "twice"), "")
    same_id_row = (2_000_000, generate_prose(70, "same id"), "web")
    null_id_rows = [(None, generate_prose(80, "nameless"), "web"), (None, None, None)]
    return [
        *rows,
        *edge_case_rows,
        duplicate_row,
        duplicate_row,
        same_id_row,
        *null_id_rows,
    ]


def make_documents_df(spark, rows, partitions=3):
    return create_df(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def with_conflicting_columns(df):
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    extra_columns = {name: F.lit(name) for name in names}
    return df.withColumns(extra_columns | {"a.b": F.create_map(F.lit(1), F.lit(2))})


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
