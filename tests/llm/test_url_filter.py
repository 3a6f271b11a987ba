"""Tests that trie lookup matches a linear scan of the rules. All URLs are synthetic."""

from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, duckdb_result, create_df, get_physical_plan
from trackfeed.llm import queries
from trackfeed.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_trie,
    classify_urls,
    longest_match,
)

PAGE_SCHEMA = "page_id bigint, url string"
HOSTS = st.text("ab.", max_size=5)
PATHS = st.text("ab/", max_size=5)
RULES_STRATEGY = st.lists(
    st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS), max_size=25
)


@settings(max_examples=500, deadline=None, database=None)
@given(RULES_STRATEGY, HOSTS, PATHS)
def test_selects_longest_matching_rule(rules, host, path):
    matches = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    best = max(
        matches,
        key=lambda r: (len(r.host), len(r.path), r.verdict == BLOCK),
        default=None,
    )
    expected = best and (best.host + best.path, best.verdict)
    assert longest_match(build_trie(rules), host, path) == expected


def test_edge_case_rows(spark):
    long_path = "/es/" + "x/" * 100_000
    cases = [
        (
            1,
            "http://A.Example.ORG/en/12?q#f",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        (1, "http://example.org/EN/12", "example.org", "/EN/12", "org/", ALLOW),
        (2, "http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        (
            3,
            "http://example.org?u=http://example.com/de/",
            "example.org",
            "",
            None,
            ALLOW,
        ),
        (4, "://É.example.com/de/\n#/fr/", "É.example.com", "/de/\n", "com/de/", BLOCK),
        (
            5,
            f"x://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            BLOCK,
        ),
        (6, "example.com/de/", "", "", None, ALLOW),
        (7, "", "", "", None, ALLOW),
        *[(None, None, "", "", None, ALLOW)] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [case[:2] for case in cases], PAGE_SCHEMA)
    )
    result = classify_urls(pages_df, queries.URL_RULES)
    assert_same_rows(result, [(page_id, *rest) for page_id, _, *rest in cases])
    assert "Exchange" not in get_physical_plan(result)


def test_empty_table_default_verdict_and_size_limit(spark):
    assert classify_urls(create_df(spark, [], PAGE_SCHEMA), queries.URL_RULES).isEmpty()
    pages_df = create_df(spark, [(1, "http://example.net/")], PAGE_SCHEMA)
    assert classify_urls(pages_df, [], default=BLOCK).first().verdict == BLOCK
    with pytest.raises(ValueError, match="broadcast"):
        classify_urls(pages_df, queries.URL_RULES, max_rule_bytes=10)


def test_rules_exceeding_broadcast_limit_give_same_verdicts(spark):
    hosts = ["a", "a.a", "b.a", "a.b.a"]
    paths = ["", "/", "/a", "/a/", "/ab", "/a/b"]
    rules = [UrlRule(*parts) for parts in product([ALLOW, BLOCK], hosts, paths)]
    rules = Random(3).sample(rules, 24)
    urls = [f"x://{host}{path}" for host, path in product([*hosts, "b"], paths)]
    pages_df = create_df(spark, list(enumerate([*urls, None])), PAGE_SCHEMA)
    multi_pass_df = classify_urls(pages_df, rules, max_rule_bytes=12)
    assert multi_pass_df.inputFiles()
    assert_same_rows(multi_pass_df, classify_urls(pages_df, rules))


def test_query_matches_reference_sql(spark, sample_dir):
    columns, expected = duckdb_result(sample_dir, queries.URL_VERDICTS_SQL, ["pages"])
    result = queries.url_verdicts(spark, sample_dir)
    assert result.columns == columns and "html" not in get_physical_plan(result)
    assert_same_rows(result, expected)
