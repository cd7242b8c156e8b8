"""Tests for the URL filter against brute-force evaluation of every rule on every URL. All URLs are synthetic."""

import random
import re

from pyspark.sql import functions as F

from claimlake.llm import queries
from claimlake.llm.bloom_cascade import BloomCascade
from claimlake.llm.url_filter import filter_urls
from tests.llm.corpus import assert_other_columns_pass_through, make_docs_df
from tests.support import assert_same_rows, physical_plan, collect_rows, read_table_rows

RULE_SCHEMA = "host string, path string, verdict string"


def make_pages_df(spark, urls):
    return make_docs_df(spark, list(enumerate(urls))).toDF("page_id", "url")


def expected_verdict(url: str | None, rules, default: str = "allow") -> dict:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + rest
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, default, None))
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(60_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    cascade = BloomCascade.build(universe_df.where("id % 100 = 0"), universe_df)
    assert (
        len(cascade.levels) >= 3
        and sum(8 * len(level.words) for level in cascade.levels) < 3 * 600
    )
    assert universe_df.where(cascade.levels[0].accepts(F.col("key"))).count() > 600
    assert [
        row["id"]
        for row in collect_rows(universe_df.where(cascade.contains(F.col("key"))))
    ] == list(range(0, 60_000, 100))


def test_edge_cases_match_brute_force(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http:///en/",
        "http://net",
        "http://net/",
        "http://planet/",
    ]
    urls += [
        "HTTP://WWW.Example.NET/en/x",
        "http://example.net/EN/",
        "http://myexample.net/en/",
        "http://É.org/fr/#a",
    ]
    urls += [
        "http://example.net:80/en/",
        "http://me@example.com/de/",
        "http://example.com/de",
        "http://a.net./",
    ]
    urls += [
        "x://a.net?/",
        "a://.net/",
        "a?b://c.net/\n",
        "http://a.org/go?to=http://b.net/",
    ]
    urls += ["http://" + "a." * 50_000 + "org/fr/" + "x" * 100_000]
    urls += urls[-3:-1]
    result_df = filter_urls(
        make_pages_df(spark, urls),
        spark.createDataFrame(list(queries.URL_RULES), RULE_SCHEMA),
    )
    expected = [
        {"page_id": i, "url": url} | expected_verdict(url, queries.URL_RULES)
        for i, url in enumerate(urls)
    ]
    assert_same_rows(result_df, expected)


def test_large_rule_set_matches_brute_force_across_multiple_passes(spark):
    rng = random.Random(10)

    def generate_host() -> str:
        return ".".join(
            rng.choices(["a", "b", "cc", "dd", "eee"], k=rng.randrange(2, 5))
        )

    def generate_path() -> str:
        return "".join(rng.choices(["/", "/x", "/yy", "/z/"], k=rng.randrange(3)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(200)
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/", None),
        ("a", "/", "maybe"),
        ("b.c", "c", "allow"),
    ]
    urls = [f"https://{generate_host()}{generate_path()}" for _ in range(2000)]
    rules_df = spark.createDataFrame(
        [*rules, *invalid_rules, ("EEE", None, "allow")], RULE_SCHEMA
    )
    rules.append(("eee", "", "allow"))
    expected = [
        {"page_id": i, "url": url} | expected_verdict(url, rules, "block")
        for i, url in enumerate(urls)
    ]
    assert_same_rows(
        filter_urls(
            make_pages_df(spark, urls), rules_df, default="block", rules_per_pass=120
        ),
        expected,
    )


def test_handles_empty_input_and_other_columns_pass_through(spark):
    rules_df = spark.createDataFrame([("net", "/", "block")], RULE_SCHEMA)
    assert collect_rows(filter_urls(make_pages_df(spark, []), rules_df)) == []
    assert (
        collect_rows(
            filter_urls(make_pages_df(spark, ["a://net/"]), rules_df.limit(0))
        )[0]["verdict"]
        == "allow"
    )
    assert_other_columns_pass_through(
        lambda df: filter_urls(df, rules_df), make_pages_df(spark, ["a://net/", None])
    )


def test_query_matches_brute_force_without_joins_or_python_udfs(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    rows = read_table_rows(sample_dir, "pages")
    assert_same_rows(
        result_df,
        [
            {"page_id": row["page_id"]}
            | expected_verdict(row["url"], queries.URL_RULES)
            for row in rows
        ],
    )
    assert not re.search(
        "Join|Exchange|Python|Pandas|Arrow|html", physical_plan(result_df)
    )
