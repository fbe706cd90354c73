import random
import re
from collections import Counter
from fnmatch import fnmatchcase

import pytest

from playcounts.llm.url_filters import (
    index_rules,
    classify_urls,
    keyword_rules,
    site_rules,
)
from tests.llm.corpora import ascii_lower, with_conflicting_columns
from tests.support import collect_multiset, create_df, collect_rows

# All rules and URLs are synthetic test data.
SITES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("a.example.org", "/", "allow"),
    ("com", "/de/", "block"),
    ("com", "/de/", "allow"),
    ("example.net", "", "block"),
    ("*ample.com", "/e*/1", "block"),
    ("*", "/(a+b)", "block"),
]
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "://org/",
        "http://org",
        "http://example.org?/es/",
    ),
    *("HTTP://EXAMPLE.ORG/ES/", "http://notexample.org/es/", "http://exampleXorg/es/"),
    *(
        "http://example.org:80/es/",
        "http://u@example.org/es/",
        "http://É.example.org/es/\n",
    ),
    *("http://a.net/?next=http://example.org/es/", "http://a.net/example.org/es/"),
    *(
        "http://example.net",
        "http://example.net.evil/",
        "http://x/(a+b)",
        "http://x/(aab)",
    ),
    "http://" + "a." * 20_000 + "org/" + "b/" * 20_000,
]


def make_pages_df(spark, rows):
    return create_df(spark, rows, "page_id BIGINT, url STRING")


def make_site_rules(spark, rows):
    return site_rules(
        create_df(spark, rows, "host STRING, path STRING, verdict STRING")
    )


def brute_force(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(site + prefix), verdict, site + prefix)
        for site, prefix, verdict in SITES
        if fnmatchcase("." + host, "*." + site) and fnmatchcase(path, prefix + "*")
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.usefixtures("at_either_size")
def test_verdicts_match_brute_force(spark):
    rng = random.Random(2)
    labels = ["a", "example", "Sample", "org"]
    path_parts = ["/es", "/en", "/de", "/1", "2", "/", "#", "?"]
    urls = [
        "http://"
        + ".".join(
            [
                *rng.choices(labels, k=rng.randrange(3)),
                rng.choice(["org", "com", "net"]),
            ]
        )
        + "".join(rng.choices(path_parts, k=rng.randrange(4)))
        for _ in range(2_000)
    ]
    rows = [
        *enumerate(urls + EDGE_CASE_URLS),
        (0, urls[0]),
        (0, "http://org/"),
        (None, "http://org/"),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(make_pages_df(spark, rows)),
        make_site_rules(spark, SITES),
    )
    expected = Counter((page_id, *brute_force(url)) for page_id, url in rows)
    assert (
        collect_multiset(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert {row[3] for row in expected} == {
        None,
        *(site + prefix for site, prefix, _ in SITES),
    }


def test_keywords_match_whole_host_tokens_and_site_rules_take_precedence(spark):
    keyword_rows = [("ads", "block"), (None, "block"), ("", "block")]
    keywords = keyword_rules(
        create_df(spark, keyword_rows, "keyword STRING, verdict STRING")
    )
    expected = {
        "http://ADS-1.example.com/": "block",
        "http://x.ads": "block",
        "http://roads.example.com/ads/": "allow",
        "http://ads.example.org/": "allow",
    }
    rules = keywords.union(make_site_rules(spark, SITES[:1]))
    classified_df = classify_urls(
        make_pages_df(spark, list(enumerate(expected))), rules
    )
    assert dict(collect_rows(classified_df, "url", "verdict")) == expected


def test_rule_is_indexed_by_its_rarest_whole_token(spark):
    token_counts = {"": 100, "example": 90, "org": 60, "en": 70, "es": 5, "com": 30}
    token_counts |= {"1": 1, "b": 2, "a": 3}
    index = index_rules(
        make_site_rules(spark, SITES),
        create_df(spark, list(token_counts.items()), "token STRING, count BIGINT"),
    )
    assert dict(collect_rows(index, "rule", "token")) == {
        "org/": "org",
        "example.org/es/": "es",
        "example.org/en/1": "org",
        "a.example.org/": "a",
        "*ample.com/e*/1": "com",
        "*/(a+b)": "b",
    }


def test_rule_without_whole_token_is_evaluated_against_every_url(spark):
    pages = make_pages_df(spark, [(1, "http://x/tracker"), (2, "http://x/music")])
    classified_df = classify_urls(
        pages, make_site_rules(spark, [("*", "/track", "block")])
    )
    assert dict(collect_rows(classified_df, "page_id", "verdict")) == {
        1: "block",
        2: "allow",
    }


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(make_pages_df(spark, []), make_site_rules(spark, SITES)).count()
        == 0
    )
    classified_df = classify_urls(
        make_pages_df(spark, [(1, "http://org/")]),
        make_site_rules(spark, []),
        default="block",
    )
    assert collect_rows(classified_df, "rule", "verdict") == [(None, "block")]
