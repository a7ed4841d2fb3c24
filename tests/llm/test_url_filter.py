"""Tests for URL rules, URL canonicalization and the Bloom filter. All URLs are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string, lit, xxhash64

from dialmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_bloom_filter,
    canonical_url,
    evaluate_urls,
    might_contain,
)
from tests.llm.texts import with_conflicting_columns
from tests.support import get_final_plan, collect_sorted_rows

RULES = [
    UrlRule(ALLOW, "test"),
    UrlRule(BLOCK, "site.test", "/es/"),
    UrlRule(ALLOW, "a.site.test", "/es/ok"),
]


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    cases = {
        "https://WWW.Site.test/es/1?x=/a#b": (
            "www.site.test",
            "/es/1",
            "site.test/es/",
            BLOCK,
        ),
        "http://a.site.test/es/okay": (
            "a.site.test",
            "/es/okay",
            "a.site.test/es/ok",
            ALLOW,
        ),
        "http://mysite.test/es/": ("mysite.test", "/es/", "test/", ALLOW),
        "http://site.test/ES/": ("site.test", "/ES/", "test/", ALLOW),
        "http://site.test?/es/": ("site.test", "", None, ALLOW),
        "x://É.invalid:8/\n://y": ("É.invalid:8", "/\n://y", None, ALLOW),
        "https://www.spam.invalid/a/?utm_source=b": (
            "www.spam.invalid",
            "/a/",
            None,
            BLOCK,
        ),
        "site.test/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = make_urls_df(
        spark,
        [
            "http://spam.invalid/a",
            "http://spam.invalid/a/",
            "http://mysite.test/es/",
            "",
            None,
        ],
    )
    pages_df = with_conflicting_columns(make_urls_df(spark, [*cases] * 2)).withColumn(
        "verdict", lit(7)
    )
    result_df = evaluate_urls(pages_df, blocklist_df, RULES)
    actual = collect_sorted_rows(
        result_df, "url", "host", "path", "rule", "verdict", "row"
    )
    assert len(actual) == 2 * len(cases) and all(
        row[1:] == (*cases[row[0]], "mine") for row in actual
    )
    assert "ShuffledHashJoin" in get_final_plan(result_df)
    assert evaluate_urls(pages_df.limit(0), blocklist_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="verdict"):
        evaluate_urls(pages_df, blocklist_df, [UrlRule("deny", "test")])


def test_canonicalizes_url_variants(spark):
    cases = {
        "HTTPS://user@WWW.A.test.:443/P//?b=2&utm_medium=x&a=1&#top": "a.test/P?a=1&b=2",
        "http://a.test:8080/?ref=x": "a.test:8080",
        "http://a.www.test/?reference=x": "a.www.test?reference=x",
        "http://" + "." * 100_000 + "a": "." * 100_000 + "a",
        "file:///etc": None,
    }
    assert (
        dict(
            make_urls_df(spark, cases)
            .select("url", canonical_url(col("url")))
            .collect()
        )
        == cases
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(100_000).select("id", xxhash64("id").alias("hash"))
    bloom_filter = build_bloom_filter(
        hashes_df.filter("id < 10000"), blocks=10_000 * 16 // 512 | 1
    )
    hits = might_contain(
        bloom_filter, hashes_df.toArrow().sort_by("id")["hash"].to_numpy()
    )
    assert hits[:10_000].all() and np.mean(hits[10_000:]) < 0.003


def test_saturated_bloom_filter_does_not_change_verdicts(spark):
    pages_df = spark.range(3000).select(
        "id", format_string("http://a.test/%d", "id").alias("url")
    )
    result_df = evaluate_urls(
        pages_df, pages_df.filter("id % 3 = 0"), max_filter_bytes=64
    )
    assert collect_sorted_rows(result_df, "id", "verdict") == [
        (n, ALLOW if n % 3 else BLOCK) for n in range(3000)
    ]
