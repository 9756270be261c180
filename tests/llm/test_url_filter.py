"""Tests for Bloom filter cascades and longest-match URL rules. All URLs are synthetic."""

import duckdb
import pyarrow as pa
import pytest

from shelfcast.llm import jobs, jobs_sql
from shelfcast.llm.bloom_cascade import build_cascade, contains
from shelfcast.llm.url_filter import apply_url_rules
from tests.llm.corpus import table
from tests.support import assert_same_rows, to_records, values

RULES_SCHEMA = "host string, path string, verdict string"


def classify_urls(spark, urls, rules, **options):
    pages_df = table(spark, "page_id long, url string", enumerate(urls)).coalesce(2)
    result_df = apply_url_rules(
        pages_df, table(spark, RULES_SCHEMA, rules).coalesce(1), **options
    )
    return values(result_df, "host", "path", "rule", "verdict", by=["page_id"])


def test_cascade_eliminates_bloom_filter_false_positives(spark):
    keys_df = spark.range(20_000, numPartitions=2).selectExpr(
        "id", "concat('key-', id) AS key"
    )
    members_df = keys_df.filter("id % 100 = 0")
    non_members_df = keys_df.filter("id % 100 != 0")
    levels = build_cascade(members_df, non_members_df)
    all_keys = pa.array([f"key-{i}" for i in range(20_000)])
    assert contains(levels, all_keys).nonzero()[0].tolist() == list(
        range(0, 20_000, 100)
    )
    assert contains(levels[:1], all_keys).sum() > 200
    assert sum(level.words.nbytes for level in levels) < 3 * 200
    with pytest.raises(ValueError, match="max_bytes"):
        build_cascade(members_df, non_members_df, max_bytes=100)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://net/#/en/": ("net", "/", "net/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "://É.example.com/de/a://b": (
            "É.example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://x.org/fr/\n"
        + "y" * 10**5: ("x.org", "/fr/\n" + "y" * 10**5, "org/fr/", "allow"),
        "http://x.net:80/": ("x.net:80", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert classify_urls(spark, cases, jobs.URL_RULES) == list(cases.values())


def test_handles_tied_conflicting_and_incomplete_rules(spark):
    rules = [
        ("a.test", "/", "allow"),
        ("test", "/ab", "block"),
        ("Both.test", None, "allow"),
        ("both.test", "", "block"),
        ("c.test", "x", "allow"),
        (None, "/", "allow"),
        ("other", "/", None),
    ]
    urls = ["x://a.test/ab", "x://both.test", "x://c.test/x", "x://other/"]
    actual = [row[2:] for row in classify_urls(spark, urls, rules, default="block")]
    expected_matches = [
        ("a.test/", "allow"),
        ("both.test", "block"),
        ("c.test/x", "allow"),
    ]
    assert actual == [*expected_matches, (None, "block")]


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    pages_df = table(
        spark, "url string, key int, rule int, host int", [("x://net/", 1, 2, 3)] * 2
    )
    rules_df = table(spark, RULES_SCHEMA, [("net", "/", "block")] * 2)
    actual = values(
        apply_url_rules(pages_df, rules_df), "key", "rule", "host", "verdict", by=()
    )
    assert actual == [(1, "net/", "net", "block")] * 2
    assert to_records(apply_url_rules(pages_df.limit(0), rules_df)) == []
    assert classify_urls(spark, ["x://net/"], []) == [("net", "/", None, "allow")]


def test_job_matches_reference_sql_without_join_or_shuffle(spark, sample_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_data}/pages.parquet").create_view("pages")
        expected = pa.table(conn.sql(jobs_sql.PAGE_VERDICTS))
    result_df = jobs.page_verdicts(spark, sample_data)
    assert_same_rows(result_df, expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(token in plan for token in ("Join", "Exchange", "html"))
