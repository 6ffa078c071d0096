"""Tests for URL rule matching and verdict propagation to aliases. All sites are fictitious."""

import re
from collections import Counter
from itertools import product
from urllib.parse import urljoin

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from foliocut.llm import queries
from foliocut.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, resolve_url
from tests.llm.support import (
    lower_ascii,
    get_executed_plan,
    table,
    with_conflicting_columns,
)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.utf8(), html=pa.utf8())
    )


def make_canonical_html(target: str) -> str:
    return f'<head><LINK href="{target}" rel="Canonical"></head>'


def reference_verdict(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = lower_ascii(host)
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return (
        host,
        path,
        longest_rule and longest_rule.name,
        longest_rule.verdict if longest_rule else ALLOW,
    )


def test_edge_case_urls_use_longest_matching_rule(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "x://NET/",
        "http://a.net",
        "http://É.planet/",
    ]
    urls += [
        "http://A.Example.NET/en/1?x=/#y",
        "http://example.net/EN/",
        "http://b.net:81/",
    ]
    urls += [
        "http://a.org/fr/?u=http://b.net/",
        "http://xexample.com/de/",
        "a://c.net/\n" * 9999,
    ]
    rows = [*enumerate(urls), *[(None, "a://example.com/de/")] * 2]
    actual = filter_urls(make_pages_df(spark, rows), queries.URL_RULES).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        (n, *reference_verdict(u)) for n, u in rows
    )


def test_corpus_verdicts_match_reference_without_python_udfs(spark, corpus_dir):
    pages = queries.read_corpus(spark, corpus_dir, "pages").collect()
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    expected = [(page.page_id, *reference_verdict(page.url)) for page in pages]
    assert sorted(row[:5] for row in verdicts_df.collect()) == sorted(expected)
    assert "Python" not in get_executed_plan(verdicts_df)


def test_block_propagates_to_aliases_unless_one_is_allowed(spark):
    meta_refresh = "<meta content='0; URL=//b.test/2?y=1&amp;x=2' http-equiv=refresh>"
    ignored_links = f"<!-- {make_canonical_html('http://bad.net/')} --><script>'{make_canonical_html('http://bad.net/')}'"
    cases = [
        ("http://a.test/1", meta_refresh, BLOCK, "alias"),
        (
            "https://www.b.test:443/2/?x=2&utm_source=f&y=1#top",
            make_canonical_html("../3"),
            BLOCK,
            "alias",
        ),
        ("http://c.test/4", None, BLOCK, "alias"),
        ("http://d.test/", ignored_links, ALLOW, "default"),
        (
            "http://e.test/",
            '<link rel="stylesheet" href="http://bad.net/">',
            ALLOW,
            "default",
        ),
        ("http://f.test/", make_canonical_html("http://other.net/x"), ALLOW, "alias"),
        (
            "http://other.net/x",
            make_canonical_html("http://good.org/fr/"),
            BLOCK,
            "rule",
        ),
        (
            "http://g.test/",
            make_canonical_html("http://h.test/index.html"),
            ALLOW,
            "default",
        ),
        ("http://h.test", make_canonical_html("http://g.test"), ALLOW, "default"),
        (None, make_canonical_html("http://bad.net/"), ALLOW, "default"),
        *(
            (f"http://i.test/{n}", make_canonical_html("//c.test/4"), BLOCK, "alias")
            for n in range(300)
        ),
    ]
    redirects = [
        ("http://b.test/3", "http://bad.net/"),
        ("http://bad.net/", "http://c.test/4"),
    ]
    redirects += [*redirects, (None, "x"), ("x", None)]
    redirects_df = table(spark, redirects, url=pa.utf8(), target=pa.utf8())
    pages_df = make_pages_df(spark, [(n, *case[:2]) for n, case in enumerate(cases)])
    actual = filter_urls(pages_df, queries.URL_RULES, redirects_df).collect()
    assert [row[4:6] for row in sorted(actual)] == [case[2:] for case in cases]


def test_resolve_url_matches_urljoin(spark):
    bases = ["https://a.test/b/c/d?q", "https://a.test", "https://a.test/b/"]
    links = "g ./g/ /g?y#s //x.test/g ?y .. ../../../g g/../h . ftp://z/".split()
    df = table(spark, product(bases, links), base=pa.utf8(), link=pa.utf8())
    for base, link, resolved in df.select(
        "*", resolve_url(col("base"), col("link"))
    ).collect():
        assert resolved == urljoin(base, link)


def test_allow_takes_precedence_for_equal_length_rules(spark):
    rules = [UrlRule(BLOCK, "ab.test", "/"), UrlRule(ALLOW, "test", "/xyz")]
    pages_df = make_pages_df(spark, [(1, "http://ab.test/xyz")])
    assert filter_urls(pages_df, rules).first().verdict == ALLOW
    with pytest.raises(ValueError):
        UrlRule("deny", "test")


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(make_pages_df(spark, []), []).collect() == []
