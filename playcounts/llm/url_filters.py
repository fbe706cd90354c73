"""URL filtering with an inverted index of pattern rules. Runs entirely in the JVM.

A rule is a regex over a URL's host and path, plus the literal tokens that every match must contain.
Each rule is indexed by whichever of its tokens is rarest among the URLs. Joining on token yields a
few candidate rules per URL, and only their regexes are evaluated, so large rule sets stay cheap.

A rules DataFrame has ``rule`` (a name), ``kind``, ``verdict``, ``priority``, ``pattern`` and
``tokens``. ``site_rules`` and ``keyword_rules`` build such DataFrames, which can be unioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcounts.llm.rows import join_salted, save_and_sum
from playcounts.llm.text import ascii_lower, text_or_empty
from playcounts.operators import lookup

_TOKEN = "[A-Za-z0-9]+"

# A token next to a wildcard, or ending a path prefix, may be part of a longer token in the URL.
_WHOLE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"

# Sentinel token added to every URL. It is the index key for rules that have no tokens.
_ANY_URL = ""

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

_BYTES_PER_RULE = 96


def site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from rows of ``host``, ``path`` and ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path; a null or
    empty path matches any path. ``*`` matches any text within the host or the path. The longest
    rule takes priority.
    """
    host = ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    pattern = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, wildcard="[^/]*"),
        F.lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, wildcard=".*"),
    )
    return sites.select(
        F.concat(host, path).alias("rule"),
        F.lit("site").alias("kind"),
        "verdict",
        F.length(F.concat(host, path)).alias("priority"),
        pattern.alias("pattern"),
        F.regexp_extract_all(
            F.concat_ws("/", host, path), F.lit(_WHOLE_TOKEN), 0
        ).alias("tokens"),
    )


def keyword_rules(keywords: DataFrame) -> DataFrame:
    """Build rules from rows of ``keyword`` and ``verdict``, with lower priority than site rules.

    A rule matches hosts that contain its keyword as a whole word: ``ads`` matches
    ``ads-1.example.com`` but not ``roads.example.com``. Null and empty keywords are dropped.
    """
    keyword = ascii_lower(F.col("keyword"))
    pattern = F.concat(
        F.lit(r"\A[^/]*?(?<![a-z0-9])"),
        _wildcard_to_regex(keyword, wildcard="[^/]*"),
        F.lit("(?![a-z0-9])"),
    )
    return keywords.filter(keyword != "").select(
        keyword.alias("rule"),
        F.lit("keyword").alias("kind"),
        "verdict",
        F.lit(-1).alias("priority"),
        pattern.alias("pattern"),
        F.regexp_extract_all(
            F.concat(keyword, F.lit("/")), F.lit(_WHOLE_TOKEN), 0
        ).alias("tokens"),
    )


def _wildcard_to_regex(glob_pattern: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(glob_pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.replace(escaped, F.lit("*"), F.lit(wildcard))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify each page's URL by its highest-priority matching rule.

    Returns one row per page with ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``kind`` and
    ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is lowercased; the path
    continues to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Priority ties
    go to ``block`` over ``allow``, then to the rule name that sorts last. If no rule matches,
    ``rule`` and ``kind`` are null and the verdict is ``default``.

    Duplicate rows and null ids are classified normally, other columns are ignored, and empty input
    gives an empty result.
    """
    url = text_or_empty("url")
    parsed = pages.select(
        "page_id",
        "url",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    # Include the id in the key so that a very frequent URL does not skew the partitions.
    page_key = F.struct("page_id", F.concat("host", "path").alias("target"))
    parsed = parsed.withColumn("page", page_key)
    target = F.col("page.target")
    url_tokens = F.array_distinct(F.regexp_extract_all(target, F.lit(_TOKEN), 0))
    page_tokens = parsed.select(
        "page", F.explode(F.array_append(url_tokens, _ANY_URL)).alias("token")
    )

    best_matches = (
        _join_candidate_rules(
            page_tokens, index_rules(rules, page_tokens.groupBy("token").count())
        )
        .filter(F.regexp_like(target, F.col("pattern")))
        .groupBy("page")
        .agg(F.max(F.struct("priority", "verdict", "rule", "kind")).alias("best"))
    )
    return parsed.join(best_matches, "page", "left").select(
        "page_id",
        "url",
        "host",
        "path",
        "best.rule",
        "best.kind",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Replace each rule's ``tokens`` with the ``token`` that has the lowest URL ``count``.

    A rule with a token that appears in no URL can never match, so it is dropped.
    """
    candidate_tokens = F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(
        F.array(F.lit(_ANY_URL))
    )
    rule_cols = rules.drop("tokens").columns
    return (
        rules.select(*rule_cols, F.explode(candidate_tokens).alias("token"))
        .join(token_counts, "token", "left")
        .groupBy(*rule_cols)
        .agg(
            F.min(F.struct(F.zeroifnull("count").alias("count"), "token")).alias(
                "rarest"
            )
        )
        .filter(F.col("rarest.count") > 0)
        .select("rarest.token", *rule_cols)
    )


def _join_candidate_rules(page_tokens: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join pages to their candidate rules on token, broadcasting the index only if it is small."""
    rule_text = F.concat_ws("", "token", "rule", "kind", "verdict", "pattern")
    rule_index, size_bytes = save_and_sum(
        rule_index, F.octet_length(rule_text) + _BYTES_PER_RULE
    )
    if size_bytes <= lookup.BROADCAST_BYTES:
        return page_tokens.join(F.broadcast(rule_index), "token")
    return join_salted(page_tokens, rule_index, "token", by="page")
