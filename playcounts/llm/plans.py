"""Corpus operators configured with production settings, plus reference SQL for some of them.

Each plan takes a Spark session and a directory containing the Parquet datasets ``documents``,
``labels``, ``pages`` and ``conversations``. Vocabulary files are read from the directory set in the
``TOKENIZER_DIR`` environment variable.
"""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcounts.errors import PlayCountsError
from playcounts.llm.additive_model import AdditiveModel
from playcounts.llm.chat import rotate_perspectives
from playcounts.llm.exact_dedup import find_exact_duplicates
from playcounts.llm.lm_scoring import UnigramVocabulary, score_documents
from playcounts.llm.mixing import cyclic_weights, plan_mix
from playcounts.llm.packing import pack_documents
from playcounts.llm.quality_classifier import fit_quality_model, score_quality
from playcounts.llm.quality_rules import apply_quality_rules
from playcounts.llm.simhash import find_near_duplicates
from playcounts.llm.substring_dedup import remove_repeated_passages
from playcounts.llm.text import is_held_out, text_or_empty, words
from playcounts.llm.url_filters import classify_urls, keyword_rules, site_rules

LATTICE_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"

LANGUAGE_MODEL_FOLDS = 10
CLASSIFIER_FOLDS = 5
QUALITY_THRESHOLD = 0.3
REPEAT_WINDOW = 35
SIMHASH_OPTIONS = {"shingle_words": 4, "radius": 4}
SOURCE_WEIGHTS = (3, 1, 2)
MIX_OPTIONS = {"budget": 1.5, "max_copies": 2}
SEQUENCE_LENGTH = 1_024

# Each rule is (host, path, verdict).
SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Hostname keywords that indicate advertising, gambling, pharmacy spam and adult sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise PlayCountsError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def train_quality_model(documents: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Train the quality classifier, holding out the labels for 20% of the documents."""
    held_out = is_held_out(F.col("doc_id"), CLASSIFIER_FOLDS)
    return fit_quality_model(documents, labels.filter(~held_out))


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability under a subword model adapted to 90% of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"),
        UnigramVocabulary.from_sentencepiece(tokenizer_file(LATTICE_VOCABULARY)),
        held_out=is_held_out(F.col("doc_id"), LANGUAGE_MODEL_FOLDS),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that substring deduplication removes per document, and hash the rest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), REPEAT_WINDOW
    )
    return deduplicated.select(
        "doc_id", "n_removed", words(text_or_empty()).alias("kept")
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT n, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width
    FROM places
    WINDOW ahead AS (PARTITION BY n ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
), judged AS (
    SELECT n, place, word, width = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY n ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN covered USING (n) GROUP BY n, doc_id
"""


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each conversation into one training example per participant's perspective."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of a positive label and whether it meets the threshold."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(documents, read_table(spark, data_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out(F.col("doc_id"), CLASSIFIER_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix 1.5 times the corpus size."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHTS), **MIX_OPTIONS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), **SIMHASH_OPTIONS
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select("doc_id", fingerprint_hex, "component_id", "kept")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenised document piece in the packed training sequences."""
    documents = read_table(spark, data_dir, "documents")
    return pack_documents(
        documents, tokenizer_file(PACKING_TOKENIZER), SEQUENCE_LENGTH
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _literal_rows(spark: SparkSession, rows: Sequence[tuple[str, ...]]) -> DataFrame:
    row_structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(F.inline(row_structs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, else by host ``keyword``."""
    sites = _literal_rows(spark, SITE_RULES).toDF("host", "path", "verdict")
    blocklist = [(word, "block") for word in BLOCKED_HOST_WORDS]
    keywords = _literal_rows(spark, blocklist).toDF("keyword", "verdict")
    rules = site_rules(sites).union(keyword_rules(keywords))
    return classify_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("kind") == "site", F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("kind") == "keyword", F.col("rule")).alias("keyword"),
    )


URL_VERDICTS_SQL = f"""
WITH parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), fitted AS (
    SELECT *,
           (SELECT arg_max({{'rule': site || prefix, 'verdict': verdict}}, length(site || prefix))
            FROM (VALUES {", ".join(map(str, SITE_RULES))}) rules (site, prefix, verdict)
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS best,
           list_max(list_intersect(regexp_extract_all(host, '[a-z0-9]+'),
                                   {list(BLOCKED_HOST_WORDS)})) AS word
    FROM parsed
)
SELECT page_id, host, path, best.rule,
       coalesce(best.verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
       if(best IS NULL, word, NULL) AS keyword
FROM fitted
"""


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is too short or repetitive, and its failed rules."""
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    basic_rules = F.array(F.lit("n_words"), F.lit("repeat_word_ratio"))
    return evaluated.select(
        "doc_id",
        *(f"quality.counts.{name}" for name in count_fields),
        F.arrays_overlap("quality.failed", basic_rules).alias("base_failed"),
        "quality.kept",
        F.array_join("quality.failed", ",").alias("failed_rules"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER claims AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER claims = 1 AS kept, sha256(bare) AS text_sha256
FROM texts WINDOW claims AS (PARTITION BY bare ORDER BY size DESC, doc_id NULLS LAST)
"""
