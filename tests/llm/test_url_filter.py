import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import SparkFiles
from pyspark.sql.functions import concat, format_string, lit

from breachlake.llm import url_filter
from breachlake.llm.queries import URL_RULES
from breachlake.llm.url_filter import (
    RuleIndex,
    UrlRule,
    build_index_entries,
    serialize_index,
    create_rule_table,
    with_url_verdicts,
)
from breachlake.operators.frames import create_literal_table
from tests.comparison import assert_same_rows

# Synthetic URLs with their expected host, path, matching rule and verdict.
CASES = [
    (
        "https://Shop.EXAMPLE.com/en/a?b=/#c",
        "shop.example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("x/y://net/fr/\n://com/", "net", "/fr/\n://com/", "net/fr/", "block"),
    ("ftp://É.net/es/é#", "É.net", "/es/é", "net/es/", "block"),
    (
        f"http://{'a.' * 50_000}net/es/",
        f"{'a.' * 50_000}net",
        "/es/",
        "net/es/",
        "block",
    ),
    ("file:///en/", "", "/en/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("rules_per_file", [url_filter.RULES_PER_FILE, 2])
def test_edge_case_urls(spark, monkeypatch, rules_per_file):
    monkeypatch.setattr(url_filter, "RULES_PER_FILE", rules_per_file)
    urls = create_literal_table(spark, [case[:1] for case in CASES], "url string")
    pages = urls.withColumns({"host": lit(1), "rule": lit(2)})
    expected = [
        dict(zip(("url", "host", "path", "rule", "verdict"), case)) for case in CASES
    ]
    assert_same_rows(
        with_url_verdicts(pages, create_rule_table(spark, URL_RULES)), expected
    )


def test_empty_rules_and_empty_pages(spark):
    pages = create_literal_table(spark, [("http://example.com/",)], "url string")
    assert (
        with_url_verdicts(pages, create_rule_table(spark, []), default="block")
        .first()
        .verdict
        == "block"
    )
    assert (
        with_url_verdicts(pages.limit(0), create_rule_table(spark, URL_RULES)).collect()
        == []
    )


def test_edge_case_rules(spark):
    rules = [
        ("block", "A.org", None),
        ("allow", "a.org", ""),
        (None, "b.org", "/"),
        ("block", None, "/"),
    ]
    rules += [("block", "c.org", "/é"), ("allow", "x.c.org", "")] * 2
    pages = create_literal_table(
        spark,
        [("://a.org",), ("://b.org/",), ("://c.org/éa",), ("://x.c.org/é",)],
        "url string",
    )
    actual = with_url_verdicts(
        pages, create_rule_table(spark, rules).withColumn("entry", lit(1))
    ).orderBy("url")
    expected = [
        ("a.org", "block"),
        (None, "allow"),
        ("c.org/é", "block"),
        ("x.c.org", "allow"),
    ]
    assert actual.select("rule", "verdict").collect() == expected


@pytest.mark.parametrize("digest_values", [2**62, 7])
def test_rule_index_matches_linear_scan_even_with_hash_collisions(
    spark, tmp_path, monkeypatch, digest_values
):
    original_digests = url_filter.digests
    rng = random.Random(0)
    monkeypatch.setattr(
        url_filter, "digests", lambda strings: original_digests(strings) % digest_values
    )
    hosts = [
        ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        for _ in range(700)
    ]
    paths = [
        "".join(rng.choices(["/x", "/y", "/xy", "/é", "/"], k=rng.randint(0, 3)))
        for _ in hosts
    ]
    rules = [
        UrlRule(rng.choice(["allow", "block"]), host, path)
        for host, path in zip(hosts[:200], paths)
    ]
    (tmp_path / "rules").write_bytes(
        serialize_index(build_index_entries(create_rule_table(spark, rules)).toArrow())
    )
    index = RuleIndex(
        [str(tmp_path / "rules")], 1, max(len(rule.host) for rule in rules)
    )
    for host, path, actual in zip(
        hosts, paths, index.longest_rules(pa.array(hosts), pa.array(paths)).to_pylist()
    ):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        assert (actual["entry"], actual["verdict"]) == (
            (best.host + best.path, best.verdict) if best else (None, None)
        )


def test_single_host_rules_are_partitioned_evenly_across_files(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "RULES_PER_FILE", 1000)
    path = format_string("/%d/", "id")
    rules = (
        spark.range(0, 16_000, 2)
        .select(lit("block"), lit("a.org"), path)
        .toDF(*UrlRule._fields)
    )
    pages = spark.range(16_000).withColumn(
        "url", concat(lit("http://www.a.org"), path, lit("page"))
    )
    existing_files = set(Path(SparkFiles.getRootDirectory()).glob("part-*"))
    blocked = with_url_verdicts(pages, rules).where("verdict = 'block'")
    assert sorted(row.id for row in blocked.collect()) == list(range(0, 16_000, 2))
    sizes = [
        file.stat().st_size
        for file in set(Path(SparkFiles.getRootDirectory()).glob("part-*"))
        - existing_files
    ]
    assert len(sizes) == 8 and max(sizes) < 1.3 * min(sizes)


@pytest.mark.parametrize(
    "rule",
    [
        ("block", "a.org", "en/"),
        ("deny", "a.org"),
        ("block", ""),
        ("block", "a.org/en"),
    ],
)
def test_malformed_rule_raises_value_error(spark, rule):
    with pytest.raises(ValueError, match="Not a URL rule"):
        with_url_verdicts(
            create_literal_table(spark, [], "url string"),
            create_rule_table(spark, [*URL_RULES, UrlRule(*rule)]),
        )
