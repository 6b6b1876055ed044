import re

import pytest
from pyspark.sql import functions as F

from rainledger.llm import queries
from rainledger.llm.tables import read_table
from rainledger.llm.url_filter import Rule, classify_urls
from tests.llm.corpus import to_multiset, generate_text, table, with_conflicting_columns

URL_SCHEMA = "page_id long, url string"


def reference_verdict(page_id, url):
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path = re.split("[?#]", without_scheme[len(host) :])[0]
    host = host.encode().lower().decode()
    matching_rules = [
        (rule.name, rule.verdict)
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda match: len(match[0]), default=(None, None)),
    )


def collect_verdicts(df):
    rows = df.collect()
    assert {row.verdict for row in rows} <= {"allow", "block"}
    return to_multiset((*row[:4], row.rule and row.verdict) for row in rows)


def test_longest_matching_rule_takes_precedence(spark, operators_in):
    urls = [
        "https://WWW.Example.ORG/en/17?x=/es/#y",
        "http://example.org/en/27",
        "http://notexample.org/es/1",
        "http://example.org",
        "http://example.org?/es/",
        "http://example.org:80/es/",
        "http://a.example.com/DE/x",
        "http://É.example.com/de/?next=http://b.example.org/",
        "://com/fr/",
        "http://example.net/" + "a/" * 1500,
        "example.org/es/",
        "",
        None,
    ]
    rows = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    result = classify_urls(
        with_conflicting_columns(table(spark, URL_SCHEMA, rows)), queries.URL_RULES
    )
    assert collect_verdicts(result) == to_multiset(
        reference_verdict(*row) for row in rows
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", operators_in(result)
    )


def test_templates_propagate_labels_to_unlabelled_pages(spark):
    slugs = [generate_text(n, 4).replace(" ", "-") for n in range(9)]
    labelled = [
        *((f"a.example/tag/{slug}/feed", True) for slug in slugs),
        *((f"a.example/news/{2000 + n}/{n:08x}ab.html", n == 0) for n in range(12)),
        # Each of these three path prefixes has too few labels to be blocked on its own.
        *(
            (f"b.example/{game}/{n}", True)
            for game in ("dice", "poker", "slots")
            for n in range(3)
        ),
        *((f"b.example/help/{n}", False) for n in range(9)),
        *((f"c.example/tag/{n}", True) for n in range(3)),
    ]
    expected = {
        "a.example/tag/never-seen/feed": ("block", "/tag/*/feed", 11 / 13),
        "a.example/news/1999/0123abcd.html": ("allow", "/news/{n}/{id}.html", 3 / 16),
        "b.example/poker/77": ("block", "/{bad}/{n}", 11 / 13),
        "b.example/help/77": ("allow", "/help/{n}", 2 / 13),
        "b.example/about/77": ("allow", "/*/{n}", 1 / 2),
        "c.example/tag/77": ("allow", "/tag/{n}", 5 / 7),
        "d.example/poker/77": ("allow", "/*/*", 1 / 2),
    }
    unlabelled = [(url, None) for url in expected]
    rows = [(f"https://{url}", label) for url, label in labelled + unlabelled]
    pages = table(spark, "url string, spam boolean", rows).withColumn(
        "page_id", F.lit(0)
    )
    result = classify_urls(pages, is_unwanted=F.col("spam")).collect()
    actual = {
        row.host + row.path: (row.verdict, row.template, row.purity) for row in result
    }
    assert {url: actual[url] for url in expected} == expected


def test_block_takes_precedence_for_equal_length_rules(spark):
    rules = [Rule("allow", "a.example", "/"), Rule("block", "example", "/ab")]
    pages = table(spark, URL_SCHEMA, [(1, "http://a.example/abc")])
    assert classify_urls(pages, rules).first().verdict == "block"
    with pytest.raises(ValueError):
        Rule("maybe", "example")


def test_handles_empty_input(spark):
    assert classify_urls(table(spark, URL_SCHEMA), queries.URL_RULES).collect() == []


def test_verdicts_match_reference_on_sample_pages(
    spark, sample_tables, without_broadcasts
):
    folder = sample_tables / "sf0.1"
    pages = read_table(spark, folder, "pages")["page_id", "url"].collect()
    assert collect_verdicts(queries.url_verdicts(spark, folder)) == to_multiset(
        reference_verdict(*row) for row in pages
    )
