"""URL parts, rules and reputations by hand."""

from __future__ import annotations

import pytest

from tillroll.llm.url_filter import judge_urls

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/fr/": "block"}


def test_rules_and_parts(spark):
    cases = [
        ("http://Example.COM/en/1?x=/a", "example.com", "/en/1", "example.com/en/", "block"),
        ("https://www.example.com/en/#top", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://a.net/fr/x", "a.net", "/fr/x", "net/fr/", "block"),
        ("http://a.net/FR/x", "a.net", "/FR/x", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?q=://b.com/", "example.com", "", None, "allow"),
        ("x://a://b", "a:", "//b", None, "allow"),
        ("no url", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id long, url string, verdict string")
    outcomes = spark.createDataFrame([], "page_id long, bad int")
    result = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES, outcomes).collect()}
    assert result == {i: c[1:] for i, c in enumerate(cases)}
    assert judge_urls(pages.limit(0), RULES, outcomes).count() == 0


def test_reputation_shrinks_to_the_domain(spark):
    urls = [f"http://h{i % 4}.bad.org/{i}" for i in range(200)] + [f"http://h{i % 4}.good.org/{i}" for i in range(200)]
    urls += ["http://new.bad.org/", "http://new.good.org/", "http://once.good.org/", "http://else.info/"]
    bad = [(i, 1 if i < 190 else 0) for i in range(400)] + [(402, 1), (402, 1), (None, 1), (3, None)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    result = {r.host: r for r in judge_urls(pages, {}, spark.createDataFrame(bad, "page_id long, bad int")).collect()}
    assert {h for h, r in result.items() if r.verdict == "block"} == {"h0.bad.org", "h1.bad.org", "h2.bad.org", "h3.bad.org", "new.bad.org"}
    assert result["new.good.org"].bad_share < result["once.good.org"].bad_share < result["new.bad.org"].bad_share
    assert result["else.info"].bad_share == pytest.approx(191 / 401)


def test_domains_below_a_suffix_of_two_labels(spark):
    urls = [f"http://h{i}.{site}.co.uk/" for site in ("bad", "good", "fine", "fair") for i in range(60)] + ["http://new.bad.co.uk/", "http://new.good.co.uk/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int(i < 60)) for i in range(240)], "page_id long, bad int")
    blocked = {r.host for r in judge_urls(pages, {}, outcomes).where("verdict = 'block'").collect()}
    assert blocked == {f"h{i}.bad.co.uk" for i in range(60)} | {"new.bad.co.uk"}
