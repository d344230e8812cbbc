"""Tests for URL rule matching and block propagation across aliases. All URLs and pages are synthetic."""

from __future__ import annotations

from urllib.parse import urljoin

from pyspark.sql.functions import col

from obsflow.llm import queries, urls
from obsflow.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import assert_rows, sorted_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
RULES = [
    ("block", "Bad.test", None),
    ("allow", "good.test", "/"),
    ("allow", "bad.test", "/fine/"),
]


def make_canonical_html(target: str) -> str:
    return f'<html><head><link href="{target}" rel="canonical"></head></html>'


def make_meta_refresh_html(target: str) -> str:
    return f"<META HTTP-EQUIV=Refresh CONTENT='0; URL={target}'>"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.COM/en/a?x=/1#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://a.net:81/es/": ("a.net:81", "/es/", None, "allow"),
        "x://net/fr/\n://b": ("net", "/fr/\n://b", "net/fr/", "block"),
        "http://É.NET/es/"
        + "a" * 100_000: ("É.net", "/es/" + "a" * 100_000, "net/es/", "block"),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    records = [(page_id, url, None) for page_id, url in enumerate(cases)]
    records += [records[2], (None, *records[2][1:])]
    pages_df = with_conflicting_columns(make_df(spark, records, PAGE_SCHEMA))
    rules = [
        *queries.URL_RULES,
        ("block", "com", "/"),
        ("block", None, "/"),
        (None, "net", "/"),
    ]
    verdicts_df = apply_url_rules(pages_df, make_df(spark, rules, RULE_SCHEMA))
    assert_rows(
        verdicts_df, [(page_id, *cases[url], None) for page_id, url, _ in records]
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    inherited_block = ("block", "bad.test")
    allowed = ("allow", None)
    cases = [
        ("http://bad.test/a", make_canonical_html("//mirror.test/a"), ("block", None)),
        ("https://MIRROR.test:443/a?utm_source=feed#top", None, inherited_block),
        ("http://mirror.test/a?page=2", None, allowed),
        (
            "http://mirror.test/deep/er",
            "<p>" * 300_000 + make_canonical_html("../a"),
            inherited_block,
        ),
        (
            "http://short.test/1",
            make_meta_refresh_html("http://short.test/2"),
            inherited_block,
        ),
        (
            "http://short.test/2",
            make_meta_refresh_html("/1")
            + make_canonical_html("http://uncrawled.bad.test/"),
            inherited_block,
        ),
        ("http://good.test/", make_canonical_html("http://bad.test/a"), allowed),
        ("http://hop.test/0", "", inherited_block),
        (
            "http://quoted.test/",
            f"<!-- {make_canonical_html('http://bad.test/a')} --><script>{make_meta_refresh_html('//bad.test/a')}",
            allowed,
        ),
        (
            "http://linking.test/",
            '<link rel="stylesheet" href="http://bad.test/canonical">',
            allowed,
        ),
        ("http://friend.test/", make_canonical_html("http://bad.test/fine/x"), allowed),
        (None, make_canonical_html("http://bad.test/a"), allowed),
    ]
    pages_df = make_df(
        spark,
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
        PAGE_SCHEMA,
    )
    redirects = [(f"http://hop.test/{hop}", str(hop + 1)) for hop in range(30)]
    redirects += [("http://hop.test/30", "http://bad.test"), (None, None)]
    verdicts_df = apply_url_rules(
        pages_df,
        make_df(spark, RULES, RULE_SCHEMA),
        make_df(spark, redirects, "url STRING, target STRING"),
    )
    expected = [(page_id, *outcome) for page_id, (_, _, outcome) in enumerate(cases)]
    assert_rows(verdicts_df.select("page_id", "verdict", "inherited_rule"), expected)


def test_resolve_url_matches_urljoin(spark):
    references = [
        "g",
        "./g/",
        "/g",
        "//g/h",
        "?y",
        "g?y/../x#s",
        "..",
        "../..",
        "../../../g",
        "g/./h/../i",
        "ftp://x/",
    ]
    pairs = [
        (base, reference)
        for base in ("http://a/b/c/d?q=/1", "https://a")
        for reference in references
    ]
    resolved_col = urls.resolve_url(col("base"), col("reference"))
    resolved_df = make_df(spark, pairs, "base STRING, reference STRING").withColumn(
        "resolved", resolved_col
    )
    assert_rows(resolved_df, [(*pair, urljoin(*pair)) for pair in pairs])


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        make_df(spark, [], PAGE_SCHEMA), make_df(spark, RULES, RULE_SCHEMA)
    ).isEmpty()
    url_only_df = make_df(
        spark, [(1, "http://bad.test/")], "page_id BIGINT, url STRING"
    )
    verdicts_df = apply_url_rules(
        url_only_df, make_df(spark, [], RULE_SCHEMA), html_col=None
    )
    assert_rows(verdicts_df, [(1, "bad.test", "/", None, "allow", None)])


def test_url_verdicts_query_applies_rules_to_every_page(spark, sample_data):
    verdict_rows = sorted_rows(queries.url_verdicts(spark, str(sample_data / "sf0.01")))
    assert (
        len(verdict_rows)
        == queries.read_corpus_table(
            spark, str(sample_data / "sf0.01"), "pages"
        ).count()
    )
    for _, host, path, rule, verdict, _ in verdict_rows:
        matching_rules = [
            (h + p, v)
            for v, h, p in queries.URL_RULES
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert (rule, verdict) == max(
            matching_rules, key=lambda match: len(match[0]), default=(None, "allow")
        )
