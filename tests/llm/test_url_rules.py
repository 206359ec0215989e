"""Tests for URL rules against SQL and pure-Python references. All URLs are synthetic."""

import random
import re

import duckdb
import pytest

from tests.helpers import assert_same_rows, data_dir, physical_plan, rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    load_test_table,
    with_conflicting_columns,
)
from txnsentry.errors import InputError
from txnsentry.llm import queries
from txnsentry.llm.url_rules import RULE_SCHEMA, apply_url_rules


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(queries.URL_RULES, RULE_SCHEMA)


def test_query_matches_sql_without_python_udfs_or_nested_loop_joins(spark):
    actual_df = queries.url_verdicts(spark, data_dir("sf0.01"))
    with duckdb.connect() as connection:
        expected = connection.register("pages", load_test_table("pages")).sql(
            queries.URL_VERDICTS_SQL
        )
        assert actual_df.columns == expected.columns
        assert_same_rows(rows(actual_df), expected.fetchall())
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", physical_plan(actual_df))


def test_handles_edge_case_urls(spark, rules):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://A.EXAMPLE.Org/es/X?u=b://c/d": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#/es/": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "://É..com/de/a\nb": ("É..com", "/de/a\nb", "com/de/", "block"),
        f"x://{'a.' * 5000}com/de/": (f"{'a.' * 5000}com", "/de/", "com/de/", "block"),
    }
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            [(url, 1) for url in cases] * 2, "url string, verdict int"
        )
    )
    verdicts_df = apply_url_rules(pages_df, rules)
    assert_same_rows(
        rows(verdicts_df, "host", "path", "rule", "verdict"), [*cases.values()] * 2
    )
    assert_conflicting_columns_preserved(verdicts_df)
    assert apply_url_rules(pages_df.limit(0), rules).isEmpty()
    assert set(
        rows(
            apply_url_rules(pages_df, rules.limit(0), default="block"),
            "rule",
            "verdict",
        )
    ) == {(None, "block")}


def test_verdicts_match_reference_with_prefix_collisions_and_tied_rules(
    spark, many_partitions
):
    rng = random.Random(0)

    def make_host_and_path(max_parts: int) -> tuple[str, str]:
        labels = rng.choices("abcd", k=rng.randint(1, max_parts))
        path_chars = rng.choices("xy/", k=rng.randint(0, max_parts))
        return ".".join(labels), "/" + "".join(path_chars)

    rule_rows = [
        (rng.choice(["allow", "block"]), *make_host_and_path(3)) for _ in range(150)
    ]
    urls = [make_host_and_path(5) for _ in range(400)]

    def reference_verdict(host: str, path: str) -> tuple:
        host_rules = [rule for rule in rule_rows if f".{host}".endswith(f".{rule[1]}")]
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in host_rules
            if path.startswith(p)
        ]
        return host, path, *max(matching_rules, default=(0, 0, "allow", None))[2:]

    pages_df = spark.createDataFrame(
        [(f"http://{host}{path}",) for host, path in urls], "url string"
    )
    verdicts_df = apply_url_rules(
        pages_df,
        spark.createDataFrame([*rule_rows, (None, None, None)], RULE_SCHEMA),
        prefix_bytes=1,
    )
    assert_same_rows(
        rows(verdicts_df, "host", "path", "verdict", "rule"),
        [reference_verdict(*url) for url in urls],
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(InputError, match="verdict"):
        apply_url_rules(
            spark.sql("SELECT '' AS url"),
            spark.createDataFrame([("deny", "org", "/")], RULE_SCHEMA),
        )


def test_canonicalization_prevents_block_rule_bypass(spark):
    # The username and password are dummy test credentials.
    blocked_variants = [
        "http://example.org:8080/es/a",
        "http://someone:secret@Example.ORG./es/a",
        "http://%45xample..org/es/a?x=/../..",
        "http://example.org/%65s/a",
        "http://example.org//es/./a",
        "http://example.org/en/%zz/../%2E%2e/es/a",
        "http://example.org/../../es/a",
        " http://exam\tple.org\\es\\a ",
        "http://example.org" + "/x" * 20_000 + "/.." * 20_000 + "/es/a",
    ]
    allowed_cases = {
        "http://example.org/es/../en/a+b%20%C3%A9%/.": ("example.org", "/en/a+b é%/"),
        "http://example.org@example.net/es/": ("example.net", "/es/"),
        "http://example.org/es/..": ("example.org", "/"),
        "http://[::1]:80": ("[::1]", "/"),
        "no address": ("", "/"),
        None: ("", "/"),
    }
    pages_df = spark.createDataFrame(
        list(enumerate([*blocked_variants, *allowed_cases])),
        "page_id bigint, url string",
    )
    rules_df = spark.createDataFrame([("block", "example.org", "/es/")], RULE_SCHEMA)
    assert (
        apply_url_rules(pages_df, rules_df)
        .filter(f"verdict = 'block' AND page_id < {len(blocked_variants)}")
        .isEmpty()
    )
    expected = [("example.org", "/es/a", "block")] * len(blocked_variants) + [
        (*parts, "allow") for parts in allowed_cases.values()
    ]
    actual = rows(
        apply_url_rules(pages_df, rules_df, canonical=True),
        "page_id",
        "host",
        "path",
        "verdict",
    )
    assert [row[1:] for row in actual] == expected
