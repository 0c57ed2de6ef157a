"""Tests for URL classification against a brute-force search of all rules and terms. All URLs are synthetic."""

import random
import re
from urllib.parse import unquote

import pyarrow.parquet as pq

from tallyfit.llm import queries
from tallyfit.llm.url_filter import SiteRule, classify_urls
from tallyfit.llm.url_terms import TERM_WEIGHTS
from tallyfit.sources.tables import table_path
from tests.llm.corpora import lower_ascii, with_conflicting_columns
from tests.support import create_df, get_physical_plan

EXPECTED_URL_DECISIONS = {
    None: "allow",
    "": "allow",
    "example.org/es/": "allow",
    "https://example.org": "allow",
    "https://WWW.Example.ORG/es/1?x#y": "block",
    "https://example.org/ES/": "allow",
    "https://badexample.org/es/xxx": "allow",
    "https://example.org/en/17": "block",
    "https://example.org:80/es/": "allow",
    "https://shop.com?next=http://a.com/de/": "allow",
    "https://casino-win.example.com/fr/1": "allow",
    "https://casino-win.example.com/en/1": "block",
    "https://example.net/casino/casino-royale": "allow",
    "https://example.net/free-download": "allow",
    "https://example.net/free/cash?prize=1": "block",
    "https://example.net/%58xX/1": "block",
    "https://essex.example.net/alphabet/roads/window": "allow",
    "https://poker777.example.net/b%6Fnus": "block",
    "https://example.net/Buy_Followers": "block",
    "://ÉCOLE.com/de/a\nb%": "block",
    f"https://{'a.' * 50_000}net/{'b' * 100_000}/warez": "block",
}


def create_pages_df(spark, urls):
    rows = [(None, url) for url in urls]
    return with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string")
    )


def plain_verdict(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = host_and_path.partition("/")[0]
    host, path = lower_ascii(host), host_and_path[len(host) :]
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    normalised_url = re.sub(r"[\W_]+", "-", unquote(url or "").lower())
    candidate_terms = (term for term in TERM_WEIGHTS if term in normalised_url)
    terms = sorted(
        term
        for term in candidate_terms
        if re.search(rf"(?<![^\W\d]){term}(?![^\W\d])", normalised_url)
    )
    weight = sum(TERM_WEIGHTS[term] for term in terms)
    fallback = None, "block" if weight >= 3 else "allow"
    return (
        host,
        path,
        *max(matching_rules, key=lambda match: len(match[0]), default=fallback),
        terms,
        weight,
    )


def test_example_urls_get_expected_verdicts(spark):
    classified_df = classify_urls(
        create_pages_df(spark, [*EXPECTED_URL_DECISIONS, *EXPECTED_URL_DECISIONS]),
        queries.SITE_RULES,
    )
    actual = classified_df.collect()
    assert [row.verdict for row in actual] == [*EXPECTED_URL_DECISIONS.values()] * 2
    assert [row[1:] for row in actual] == [
        *map(plain_verdict, EXPECTED_URL_DECISIONS)
    ] * 2
    assert "Exchange" not in get_physical_plan(classified_df)


def test_random_term_combinations_match_reference(spark):
    rng = random.Random(0)
    url_parts = [*TERM_WEIGHTS, *["-", "/", ".", "7", "x", "é", "%2d", "?"] * 20]
    urls = ["http://" + "".join(rng.choices(url_parts, k=8)) for _ in range(2000)]
    actual = classify_urls(create_pages_df(spark, urls), queries.SITE_RULES).collect()
    assert [row[1:] for row in actual] == [*map(plain_verdict, urls)]


def test_query_matches_reference(spark, sample_dir):
    rows = pq.read_table(table_path(sample_dir, "pages")).to_pylist()
    expected = [(page["page_id"], *plain_verdict(page["url"])) for page in rows]
    assert sorted(queries.url_verdicts(spark, sample_dir).collect()) == sorted(expected)


def test_tie_break_prefers_longer_host_then_block_rule(spark):
    rules = [SiteRule("block", "b.c", "/xy"), SiteRule("allow", "a.b.c", "/")]
    rules += [SiteRule("allow", "d"), SiteRule("block", "d")]
    actual = classify_urls(
        create_pages_df(spark, ["x://a.b.c/xyz", "x://d/"]), rules, weights={}
    ).collect()
    assert [(row.rule, row.verdict) for row in actual] == [
        ("a.b.c/", "allow"),
        ("d/", "block"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(create_pages_df(spark, [])).collect() == []
