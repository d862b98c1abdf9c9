"""Tests for sort-based URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re

from pyspark.sql import functions as F

from airtide.llm import queries
from airtide.llm.urls import apply_url_rules
from airtide.sources.tables import create_literal_table
from tests.llm import plain

RULE_SCHEMA = "verdict string, host string, path string"


def reference_url_verdicts(pages, rules, default="allow"):
    for page_id, url in pages:
        after_scheme = (url or "").partition("://")[2]
        host = re.split("[/?#]", after_scheme)[0]
        host, path = (
            host.translate(plain.ASCII_LOWER),
            re.split("[?#]", after_scheme[len(host) :])[0],
        )
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if (host == domain or host.endswith(f".{domain}"))
            and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=(default, None))
        yield page_id, host, path, rule, verdict


def test_url_verdicts_match_reference_on_sample_pages(spark, medium_tables):
    pages = plain.read_rows(medium_tables, "pages", "page_id", "url")
    expected = plain.sort_rows(reference_url_verdicts(pages, queries.URL_RULES))
    assert plain.result(queries.url_verdicts(spark, medium_tables)) == expected


def test_nested_rules_apply_across_all_partitions_of_skewed_host(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)

    def generate_host():
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é", ""], k=rng.randint(1, 4))
        )

    def generate_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host() or "b", generate_path())
        for _ in range(300)
    ]
    pages = [
        (i, f"http://{generate_host() if i % 2 else 'ab.a'}{generate_path()}")
        for i in range(4_000)
    ]
    pages_df = create_literal_table(spark, pages, "page_id long, url string")
    verdicts_df = apply_url_rules(
        pages_df, create_literal_table(spark, rules, RULE_SCHEMA), default="block"
    )
    assert plain.result(verdicts_df) == plain.sort_rows(
        reference_url_verdicts(pages, rules, "block")
    )
    partition_ids_df = (
        verdicts_df.withColumn("task", F.spark_partition_id())
        .filter("host = 'ab.a'")
        .select("task")
    )
    assert partition_ids_df.distinct().count() > 4


def test_handles_edge_case_urls_and_rules(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://ORG",
        "http://x.Org?a=/es/",
        "x://org#/",
    ]
    urls += [
        "http://notexample.org/es/",
        "http://Example.org/es/?u=http://b.com/de/",
        "a://İ.org/",
    ]
    urls += [
        "http://example.org:80/es/",
        "http://example.org/en/1\n2",
        f"x://org/{'a' * 10**6}",
    ]
    pages = [
        *enumerate(urls),
        (7, urls[7]),
        (None, "ftp://a.com/de/"),
        (30, "http://net"),
    ]
    pages_df = create_literal_table(spark, pages, "page_id long, url string")
    pages_df = pages_df.withColumns(
        {name: F.lit(1) for name in ("host", "key", "range", "verdict")}
    )
    edge_case_rules = [
        ("block", "NET", None),
        ("block", None, "/"),
        (None, "org", "/es/x/y/z/longest"),
    ]
    rules_df = create_literal_table(
        spark, [*queries.URL_RULES, *edge_case_rules], RULE_SCHEMA
    )
    expected = reference_url_verdicts(pages, [*queries.URL_RULES, ("block", "net", "")])
    assert plain.result(apply_url_rules(pages_df, rules_df)) == plain.sort_rows(
        expected
    )
    assert plain.result(
        apply_url_rules(pages_df, rules_df.limit(0))
    ) == plain.sort_rows(reference_url_verdicts(pages, []))
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0
