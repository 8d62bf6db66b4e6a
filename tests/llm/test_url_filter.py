"""URL verdicts: parts and rules against plain Python, and templates learned from ruled URLs."""

from __future__ import annotations

import re

from solestat.llm.url_filter import RULES, judge_urls

SCHEMA = "page_id bigint, url string, host string, template string, n int"


def parts(url):
    if "://" not in (url or ""):
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    return host.translate({i: i + 32 for i in range(65, 91)}), re.split("[?#]", rest[len(host) :], maxsplit=1)[0]


def rule(host, path):
    fits = [r for r in RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    return max(fits, key=lambda r: len(r[1] + r[2]), default=None)


def test_every_url_gets_its_parts_and_longest_rule(spark):
    urls = [None, "", "no scheme", "http://", "http://ORG", "http://Org/", "x://a.example.org/es/1", "http://example.org/es"]
    urls += ["http://example.org/en/1?x#y", "http://example.org/en/2", "http://notexample.org/es/", "http://a.com/fr/", "http://com/de/x"]
    urls += ["http://a.net?q=://b.com/de/", "http://É.org/#a", "a\nb://x.org/\n/es/", "http://a.com#/de/", "http://example.org:80/es/"]
    rows = [(i, url, "h", "t", 1) for i, url in enumerate(urls)] * 2
    found = judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()
    assert len(found) == len(rows)
    for row in found:
        fits = rule(*parts(urls[row.page_id]))
        assert (row.host, row.path) == parts(urls[row.page_id])
        assert row.rule == (fits and fits[1] + fits[2])
        assert row.verdict == (fits[0] if fits else "allow")


def test_templates_generalise_what_varies_and_learn_from_rules(spark):
    rules = [("block", "shop.test", "/ads/1"), ("allow", "shop.test", "/news/1")]
    urls = [f"http://shop.test/{part}/{n}/x{n}" for part in ("ads", "news") for n in range(100, 300)]
    rows = [(i, url, "h", "t", 1) for i, url in enumerate([*urls, "http://other.test/ads/7/x"])]
    found = {row.page_id: row for row in judge_urls(spark.createDataFrame(rows, SCHEMA), rules).collect()}
    assert {found[i].template for i in range(200)} == {"/ads/*/*"}
    assert {found[i].verdict for i in range(200)} == {"block"}
    assert {found[i].verdict for i in range(200, 401)} == {"allow"}


def test_an_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), RULES).collect() == []


def test_small_sections_do_not_speak_for_each_other(spark):
    rules = [("block", "big.test", "/s0/"), ("block", "small.test", "/s0/")]
    urls = [f"http://{host}.test/s{s}/{n}" for host, pages in (("big", 50), ("small", 6)) for s in range(31) for n in range(pages)]
    rows = [(i, url, "h", "t", 1) for i, url in enumerate(urls)]
    found = {row.page_id: row.verdict for row in judge_urls(spark.createDataFrame(rows, SCHEMA), rules).collect()}
    assert found == {i: "block" if "/s0/" in url else "allow" for i, url in enumerate(urls)}


def test_paths_are_followed_to_where_the_rules_disagree(spark):
    rules = [("block", "deep.test", "/a/b/c/d/ads/1"), ("allow", "deep.test", "/a/b/c/d/news/1")]
    urls = [f"http://deep.test/a/b/c/d/{part}/{n}" for part in ("ads", "news") for n in range(100, 300)]
    rows = [(i, url, "h", "t", 1) for i, url in enumerate(urls)]
    found = {row.page_id: row.verdict for row in judge_urls(spark.createDataFrame(rows, SCHEMA), rules).collect()}
    assert found == {i: "block" if "/ads/" in url else "allow" for i, url in enumerate(urls)}
