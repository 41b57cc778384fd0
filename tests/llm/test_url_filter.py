"""Tests for URL filtering rules, the blocklist and the Bloom pre-filter."""

import pytest
from pyspark.sql import functions as F

from aerotally.llm import url_filter
from aerotally.llm.bloom import build_filter
from aerotally.llm.url_filter import canonicalize_url, classify_urls
from tests.support import multiset, frame, get_physical_plan, rows

RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/es/", "block"),
    ("example.org", "/es/", "block"),
    ("example.org", "/es/free", "allow"),
    ("tie.test", "", "allow"),
    ("tie.test", "", "block"),
    (None, "/", "block"),
    ("net", None, "block"),
]
BLOCKLIST = [
    "http://spam.test/a?x=1&y=2",
    "http://spam.test/a?x=1&y=2",
    "http://a.org/b",
    "x",
    None,
]
# Each case is a URL followed by its expected host, path, matched rule, verdict and blocklist flag.
CASES = [
    (None, "", "", None, "allow", False),
    ("", "", "", None, "allow", False),
    ("example.org/es/", "", "", None, "allow", False),
    ("http:///es/", "", "/es/", None, "allow", False),
    ("http://org/", "org", "/", "org/", "allow", False),
    ("http://example.org?to=/es/", "example.org", "", None, "allow", False),
    (
        "HTTP://A.b.EXAMPLE.org/es/1#x",
        "a.b.example.org",
        "/es/1",
        "example.org/es/",
        "block",
        False,
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow", False),
    ("http://example.org/es", "example.org", "/es", "org/", "allow", False),
    (
        "http://example.org/es/freed",
        "example.org",
        "/es/freed",
        "example.org/es/free",
        "allow",
        False,
    ),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow", False),
    (
        "http://É.net/x://example.org/es/",
        "É.net",
        "/x://example.org/es/",
        None,
        "allow",
        False,
    ),
    ("http://tie.test", "tie.test", "", "tie.test", "block", False),
    ("https://www.spam.test/a/?y=2&x=1", "www.spam.test", "/a/", None, "block", True),
    ("https://spam.test/a?x=1", "spam.test", "/a", None, "allow", False),
    ("https://a.org/b", "a.org", "/b", "org/", "allow", True),
    (
        "x://" + "a." * 20_000 + "org/\n",
        "a." * 20_000 + "org",
        "/\n",
        "org/",
        "allow",
        False,
    ),
]


def make_urls_df(spark, urls):
    return frame(spark, "url string", [(url,) for url in urls])


def make_rules_df(spark, rules):
    return frame(spark, "host string, path string, verdict string", rules)


def test_classify_urls_assigns_verdicts_and_preserves_columns(spark):
    pages_df = make_urls_df(spark, [case[0] for case in CASES] * 2)
    pages_df = pages_df.selectExpr(
        "url", "1 AS key", "2 AS decision", "3 AS bloom", "4 AS host"
    )
    classified_df = classify_urls(
        pages_df, make_rules_df(spark, RULES), make_urls_df(spark, BLOCKLIST)
    )
    assert rows(classified_df) == multiset(
        *[(url, 1, 2, 3, *expected) for url, *expected in CASES] * 2
    )
    assert "Python" not in get_physical_plan(classified_df)


def test_classify_urls_handles_empty_inputs(spark):
    empty_urls_df = make_urls_df(spark, [])
    empty_rules_df = make_rules_df(spark, [])
    assert rows(
        classify_urls(make_urls_df(spark, BLOCKLIST), empty_rules_df, empty_urls_df),
        "verdict",
    ) == {("allow",): 5}
    assert (
        classify_urls(
            empty_urls_df, make_rules_df(spark, RULES), make_urls_df(spark, BLOCKLIST)
        ).count()
        == 0
    )


def test_canonicalize_url_normalizes_variants(spark):
    canonical_by_url = {
        "https://user@WWW.A.test:443/a/index.html?b=2&utm_source=x&a=1#top": "a.test/a?a=1&b=2",
        "http://m.example.com./a/?&ref=x": "example.com/a",
        "http://example.com:8080/A?refund=1": "example.com:8080/A?refund=1",
        "no scheme": None,
    }
    assert (
        dict(
            make_urls_df(spark, canonical_by_url)
            .select("url", canonicalize_url(F.col("url")))
            .collect()
        )
        == canonical_by_url
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_filter(spark.range(5_000), "id", 5_000)
    candidates_df = bloom_filter.possible_hits(spark.range(105_000), "id")
    assert candidates_df.where("id < 5000").count() == 5_000
    assert 0 < candidates_df.where("id >= 5000").count() < 300


@pytest.mark.parametrize("join", ["BroadcastHashJoin", "ShuffledHashJoin"])
def test_join_removes_false_positives_from_saturated_bloom_filter(
    spark, monkeypatch, join
):
    if join == "ShuffledHashJoin":
        monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", 0)
    pages_df = spark.range(3_000).selectExpr(
        "id", "concat('http://host.test/', id) AS url"
    )
    classified_df = classify_urls(
        pages_df,
        make_rules_df(spark, []),
        pages_df.where("id < 1000"),
        bits_per_key=0.5,
    )
    assert rows(classified_df.where("verdict = 'block'"), "id") == rows(
        spark.range(1_000)
    )
    assert f"{join} [key" in get_physical_plan(classified_df)
