"""Tests for the URL filter's rule and term matching. All URLs here are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from railclock.llm import queries
from railclock.llm.url_filter import ALLOW, BLOCK, SOFT, STRICT, UrlRule, classify_urls
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.rows import collect_records, table, values


def run_url_filter(spark, urls, *columns, **options):
    pages = table(spark, "page_id bigint, url string", list(enumerate(urls)))
    return [
        row[1:] for row in values(classify_urls(pages, **options), "page_id", *columns)
    ]


def test_parses_host_and_path(spark):
    cases = {
        "HTTP://WWW.Éxample.ORG:80/A/b?c=/d#e": ("www.Éxample.org:80", "/A/b"),
        "x://one?next=y://two/": ("one", ""),
        "://one#/two": ("one", ""),
        "file:///a\nb": ("", "/a\nb"),
        "example.org/es/": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    assert run_url_filter(spark, cases, "host", "path") == list(cases.values())


def test_longest_matching_rule_overrides_shorter_rules_and_terms(spark):
    cases = {
        "http://a.b.example.org/es/1": ("example.org/es/", BLOCK),
        "http://example.org/en/12": ("example.org/en/1", BLOCK),
        "http://example.org/en/21": ("org/", ALLOW),
        "http://example.org/ES/": ("org/", ALLOW),
        "http://counterexample.org/es/": ("org/", ALLOW),
        "http://porn.example.com/fr/": ("com/fr/", ALLOW),
        "http://com/de/": ("com/de/", BLOCK),
        "http://telecom/de/": (None, ALLOW),
        "http://porn.example.org": (None, BLOCK),
    }
    assert run_url_filter(
        spark, cases, "rule", "verdict", rules=queries.URL_RULES
    ) == list(cases.values())


def test_rule_ties_prefer_longer_host_then_block(spark):
    rules = [
        UrlRule(BLOCK, "c", "/de"),
        UrlRule(ALLOW, "b.c"),
        UrlRule(BLOCK, "d"),
        UrlRule(ALLOW, "d"),
    ]
    assert run_url_filter(spark, ["x://b.c/de", "x://d/"], "verdict", rules=rules) == [
        (ALLOW,),
        (BLOCK,),
    ]
    with pytest.raises(ValueError, match="allow or block"):
        run_url_filter(spark, [], rules=[UrlRule("maybe", "org")])


def test_blocks_on_one_strict_or_two_distinct_soft_terms(spark):
    cases = {
        "http://x.test/XXX2": (1, 0, BLOCK),
        "http://x.test/%70orn": (1, 0, BLOCK),
        "http://link--farm.test/": (1, 0, BLOCK),
        "http://cheap.test/?q=pills": (0, 2, BLOCK),
        "http://free.test/free/free": (0, 1, ALLOW),
        "http://sussex.test/adult-education": (0, 1, ALLOW),
        "http://specialist.test/between/windows": (0, 0, ALLOW),
    }
    assert run_url_filter(spark, cases, "n_strict", "n_soft", "verdict") == list(
        cases.values()
    )


def test_matched_terms_equal_per_term_regex_search(spark):
    rng = random.Random(3)
    vocabulary = {"ab": SOFT, "aba": SOFT, "b": 0.25, "ba ab": STRICT, "a1": SOFT}
    urls = ["".join(rng.choices("aaabbb-/1", k=rng.randrange(25))) for _ in range(500)]
    for url, actual in zip(
        urls, run_url_filter(spark, urls, "terms", "verdict", vocabulary=vocabulary)
    ):
        patterns = {term: term.replace(" ", "[-/]+") for term in sorted(vocabulary)}
        terms = [
            term
            for term, x in patterns.items()
            if re.search(f"(?<![ab]){x}(?![ab])", url)
        ]
        assert actual == (
            terms,
            BLOCK if sum(map(vocabulary.get, terms)) >= 1 else ALLOW,
        )


def test_classifies_edge_case_rows_without_a_shuffle(spark):
    long_url = "http://" + "a." * 100_000 + "org/" + "b" * 100_000
    pages = table(
        spark,
        "page_id bigint, url string",
        [(1, long_url), (1, long_url), (None, "xxx")],
    )
    result_df = classify_urls(with_conflicting_columns(pages), queries.URL_RULES)
    expected = [(1, "org/", ALLOW), (1, "org/", ALLOW), (None, None, BLOCK)]
    assert values(result_df, "page_id", "rule", "verdict") == expected
    assert "Exchange" not in get_physical_plan(result_df)
    assert run_url_filter(spark, []) == []
    assert run_url_filter(spark, ["xxx"], "verdict", vocabulary={}) == [(ALLOW,)]


def test_sample_pages_match_reference_rules_and_verdicts(spark, sample_dir):
    pages = pq.read_table(Path(sample_dir, "pages.parquet")).to_pydict()
    urls = dict(zip(pages["page_id"], pages["url"]))
    results = collect_records(queries.url_verdicts(spark, sample_dir))
    assert len(results) == len(urls)
    for row in results:
        host, path = re.search("://([^/?#]*)([^?#]*)", urls[row["page_id"]]).groups()
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        }
        assert row["rule"] == max(matching_rules, key=len, default=None)
        term_verdict = BLOCK if row["term_weight"] >= 1 else ALLOW
        assert row["verdict"] == matching_rules.get(row["rule"], term_verdict)
