"""Example-based tests for the URL filter's rules and brute-force tests for its models. All URLs are fictitious."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from skerry.llm.jobs import URL_RULES
from skerry.llm.urls import Rule, filter_urls
from tests.helpers import rows_by_key, rows
from tests.llm.samples import generate_text


@pytest.fixture
def pages(table):
    return lambda urls: table(list(enumerate(urls)), "page_id int, url string")


def test_longest_matching_rule_takes_precedence(pages):
    expected = {
        "https://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/"),
        "https://example.org/en/10": ("example.org", "/en/10", "example.org/en/1"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "x://org/": ("org", "/", "org/"),
        "https://example.org?/es/": ("example.org", "", None),
        "https://example.com/DE/": ("example.com", "/DE/", None),
        "https://É.example.com:80/de/": ("É.example.com:80", "/de/", None),
        "a://example.net/b://example.com/fr/\n": (
            "example.net",
            "/b://example.com/fr/\n",
            None,
        ),
        f"https://example.com/fr/{'x' * 20_000}": (
            "example.com",
            f"/fr/{'x' * 20_000}",
            "com/fr/",
        ),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    actual = rows_by_key(
        filter_urls(pages(expected), URL_RULES).select(
            "url", "host", "path", "rule", "verdict"
        )
    )
    verdicts_by_rule = {rule.host + rule.path: (rule.verdict,) for rule in URL_RULES}
    assert {url: row[:3] for url, row in actual.items()} == expected
    assert all(
        verdict in verdicts_by_rule.get(rule, ("allow", "block"))
        for *_, rule, verdict in actual.values()
    )


def witten_bell(train_urls, order):
    """Fit a Witten-Bell n-gram model and return a function computing a URL's mean log-likelihood per character."""

    def extract_ngrams(url):
        padded = f"{'\x02' * order}{url}\x03"
        return [
            ([padded[pos - size : pos] for size in range(order + 1)], padded[pos])
            for pos in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for contexts, char in (
        ngram for url in train_urls for ngram in extract_ngrams(url)
    ):
        for context in contexts:
            counts_by_context[context][char] += 1

    def log_probability(contexts, char):
        probability = 1 / 256
        for char_counts in filter(None, map(counts_by_context.get, contexts)):
            probability = (char_counts[char] + len(char_counts) * probability) / (
                char_counts.total() + len(char_counts)
            )
        return math.log(probability)

    return lambda url: sum(log_probability(*ngram) for ngram in extract_ngrams(url)) / (
        len(url) + 1
    )


def test_unmatched_urls_are_classified_by_likelihood_ratio(pages, at_any_size):
    def make_url(host, language, seed):
        return (
            f"https://{host}.test/{generate_text(5, seed, language).replace(' ', '/')}"
        )

    allowed_urls, blocked_urls = (
        [make_url(host, language, seed) for seed in range(60)]
        for host, language in (("a", "en"), ("b", "es"))
    )
    unmatched_urls = {
        make_url("c", language, seed): language
        for language in ("en", "es")
        for seed in range(100, 120)
    }
    rules = [Rule("allow", "a.test", "/"), Rule("block", "b.test", "/")]
    result_df = filter_urls(
        pages([*allowed_urls, *blocked_urls, *unmatched_urls, *[allowed_urls[0]] * 80]),
        rules,
        order=2,
    )
    actual = rows(
        result_df.selectExpr("url", "verdict", "ratio", "pmod(xxhash64(url), 5) = 0")
    )
    held_out = {url for url, *_, is_held_out in actual if is_held_out}
    score_allowed, score_blocked = (
        witten_bell(set(urls) - held_out, 2) for urls in (allowed_urls, blocked_urls)
    )
    assert len(actual) == 240
    assert all(
        ratio == pytest.approx(score_blocked(url) - score_allowed(url), abs=1e-6)
        for url, _, ratio, _ in actual
    )
    assert all(
        (verdict == "block") == (unmatched_urls[url] == "es")
        for url, verdict, *_ in actual
        if url in unmatched_urls
    )


def test_allows_all_urls_without_training_examples(pages):
    result_df = filter_urls(pages(["https://a.test/", None]), [])
    assert rows_by_key(result_df.select("page_id", "verdict")) == {
        0: "allow",
        1: "allow",
    }


def test_handles_extra_columns_and_empty_tables(pages, check_columns):
    check_columns(
        lambda df: filter_urls(df, URL_RULES), pages([None, "x://org/"]), "verdict"
    )
