"""Test URL verdicts against hand-written cases, and the token index against brute-force rule matching."""

import random
import re

import duckdb
from pyspark.sql.functions import col, lit

from storelens import statements
from storelens.llm import queries
from storelens.llm.urls import filter_urls, build_rule_index
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    as_dicts,
    collect_by_id,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)


def make_pages_df(spark, urls):
    return documents(spark, enumerate(urls), "page_id").withColumnRenamed("text", "url")


def run_url_filter(
    spark, pages_df, patterns=queries.URL_PATTERNS, site_rules=queries.SITE_RULES
):
    site_rules_df = spark.createDataFrame(
        list(site_rules), "verdict string, host string, path string"
    )
    return filter_urls(
        pages_df,
        site_rules_df,
        documents(spark, enumerate(patterns)).toDF("number", "pattern"),
    )


def test_site_rules_take_precedence_over_patterns(spark):
    cases = {
        "https://WWW.Example.COM/en/1?x=/y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "https://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://casino.example.com/de/": (
            "casino.example.com",
            "/de/",
            "com/",
            "allow",
        ),
        "https://example.com?/en/": ("example.com", "", None, "allow"),
        "https://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
        "https://É.org/a.net/es/\n": ("É.org", "/a.net/es/\n", None, "allow"),
        "https://Casino-win.org/": ("casino-win.org", "/", None, "block"),
        "https://casinos.org/": ("casinos.org", "/", None, "allow"),
        "https://en.wikipedia.org/wiki/Casino": (
            "en.wikipedia.org",
            "/wiki/Casino",
            None,
            "allow",
        ),
        f"http://a.org/?{'q=1&' * 50_000}f=a.exe": ("a.org", "/", None, "block"),
        "casino.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = as_dicts(run_url_filter(spark, make_pages_df(spark, cases)))
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in rows
    } == cases


def reference_match(pattern, address):
    body = pattern.removeprefix("||").removesuffix("|")
    parts = [
        {"*": ".*", "^": "([^a-z0-9]|^|$)"}.get(char, re.escape(char)) for char in body
    ]
    start, end = r"^([^/?#]*\.)?" * pattern.startswith("||"), "$" * pattern.endswith(
        "|"
    )
    return re.search("".join([start, *parts, end]), address, re.IGNORECASE)


def test_token_index_matches_brute_force_search(spark):
    rng = random.Random(2)
    tokens = ["ad", "Ads", "bad", "x1", "shop", "img", "news"]

    def join_random_tokens(separators, count):
        return "".join(
            rng.choice(tokens) + rng.choice(separators) for _ in range(count)
        ) + rng.choice(tokens)

    addresses = [
        f"{join_random_tokens('.-', 2)}/{join_random_tokens('/_?=.', 2)}"
        for _ in range(400)
    ]
    prefixes = ["", "||", "^", "/"]
    suffixes = ["", "|", "^", "."]
    patterns = [
        rng.choice(prefixes)
        + join_random_tokens("./^*_?", rng.randint(1, 2))
        + rng.choice(suffixes)
        for _ in range(50)
    ]
    actual = collect_by_id(
        run_url_filter(
            spark,
            make_pages_df(spark, [f"http://{address}" for address in addresses]),
            patterns,
            [],
        ),
        "page_id",
    )
    for page_id, address in enumerate(addresses):
        matching_patterns = sorted(
            pattern for pattern in patterns if reference_match(pattern, address)
        )
        assert actual[page_id]["pattern"] == max(
            matching_patterns, key=len, default=None
        ), address
    assert 40 < sum(row["verdict"] == "block" for row in actual.values()) < 360


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules_df = spark.createDataFrame(
        [("/common/rare/unseen",), ("open*ends",)], "name string"
    )
    tokens_df = spark.createDataFrame(
        [("",)] * 3 + [("common",)] * 3 + [("rare",)], "token string"
    )
    index_df = build_rule_index(rules_df.withColumn("literal", col("name")), tokens_df)
    assert dict(index_df.collect()) == {"/common/rare/unseen": "rare", "open*ends": ""}


def test_handles_edge_case_rules_ties_duplicates_conflicting_columns_and_empty_input(
    spark,
):
    site_rules = [
        ("allow", "a.org", None),
        ("block", "A.org", ""),
        ("block", None, "/"),
        (None, "a.org", "/x"),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, ["http://a.org/x"] * 2), "address", "Verdict"
    ).withColumn("page_id", lit(None))
    rows = as_dicts(run_url_filter(spark, pages_df, [None, "", "@@", "(["], site_rules))
    assert [(row["address"], row["rule"], row["verdict"]) for row in rows] == [
        ("given", "a.org", "block")
    ] * 2
    assert run_url_filter(spark, make_pages_df(spark, [])).count() == 0


def test_sample_pages_match_reference_sql(spark, sample_tables):
    actual_df = queries.url_verdicts(spark, sample_tables)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_tables}/pages.parquet").create_view("pages")
        expected = connection.sql(
            statements.build_statement("deciding_site_rules")
        ).to_arrow_table()
    assert_same_rows(actual_df.select(expected.column_names), expected)
    assert not re.search(
        "Python|Arrow|html|Cartesian|NestedLoop", get_physical_plan(actual_df)
    )
