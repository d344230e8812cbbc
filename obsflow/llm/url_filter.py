"""Rule-based URL filtering that propagates blocks through redirects and canonical links. DataFrame functions only.

A blocked site is often reachable through other URLs: a short link, a mirror, an old domain. Redirects
and canonical links declare two URLs to be the same page, so their connected components are groups of
aliases, and a block on any member propagates to the others.

An explicit allow takes precedence: a URL that a rule allows stays allowed, regardless of its aliases.
Allows do not propagate, or any page could bypass the filter with a canonical link to an allowed site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    unhex,
    when,
)

from obsflow.llm import urls
from obsflow.llm.components import connected_components
from obsflow.llm.tables import Store, scratch_tables, materialize_table
from obsflow.operators.skew import salted_join

RULE_SCHEMA = "verdict STRING, host STRING, path STRING"
ALLOW, BLOCK = "allow", "block"


def _url_columns(url: Column) -> list[Column]:
    """Return ``host``, ``path``, their hash as the join key ``place``, and the URL's ``node`` in the alias graph."""
    host, path = urls.host(url), urls.path(url)
    join_key = substring(unhex(sha2(concat(host, path), 256)), 1, 16)
    return [
        host.alias("host"),
        path.alias("path"),
        join_key.alias("place"),
        urls.resource_key(url).alias("node"),
    ]


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = urls.host(concat(lit("://"), col("host")))
    rules = rules.select(
        lower("verdict").alias("verdict"),
        host.alias("domain"),
        col("path").alias("prefix"),
    )
    valid_rules = rules.fillna({"prefix": ""}).filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("domain") != "")
    )
    return valid_rules.distinct().withColumn("rule", concat("domain", "prefix"))


def _match_rules(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each matched ``place``, joining on host and parent domains."""
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    url_domains = parsed_urls.select(
        "node", "place", "path", explode(domains).alias("domain")
    )
    join_inputs = [
        df.withColumn("domain", sha2("domain", 256)) for df in (url_domains, rules)
    ]
    matches = salted_join(*join_inputs, ["domain"], ["node"]).filter(
        col("path").startswith(col("prefix"))
    )
    precedence = struct(length("rule"), col("verdict") == ALLOW, "rule", "verdict")
    return (
        matches.groupBy("place")
        .agg(F.max(precedence).alias("best"))
        .select("place", "best.rule", "best.verdict")
    )


def _propagate_blocks(blocked: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """Return each blocked ``node`` and its aliases, with the lexicographically first rule as ``blocked_by``."""
    edges = links.select(
        urls.resource_key(col("url")).alias("a"),
        urls.resource_key(col("target")).alias("b"),
    )
    components = connected_components(store(edges), store)
    direct = store(blocked.groupBy("node").agg(F.min("rule").alias("blocked_by")))
    component_blocks = (
        direct.join(components, "node")
        .groupBy("component")
        .agg(F.min("blocked_by").alias("blocked_by"))
    )
    inherited = salted_join(components, component_blocks, ["component"], ["node"]).drop(
        "component"
    )
    return (
        direct.unionByName(inherited)
        .groupBy("node")
        .agg(F.min("blocked_by").alias("blocked_by"))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str | None = "html",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``inherited_rule`` for every page.

    A rule (see ``RULE_SCHEMA``) matches its host and all subdomains if the URL's path starts with the
    rule's path. The longest match wins, and allow rules win ties. An unmatched page is blocked if one
    of its aliases is, and ``inherited_rule`` then names that rule; otherwise it is allowed.
    Aliases come from canonical links and refresh redirects anywhere in the HTML, and from the ``url``
    and ``target`` of ``redirects``. They need not appear in ``pages``, and may form chains and cycles.

    There is one output row per input row, including duplicates and null ids. A URL that is null or lacks
    ``://`` has an empty host and path and no aliases. Null HTML declares no aliases. Rules without a host
    or a known verdict are ignored, and a null path matches every path. Empty input gives an empty result.
    """
    html = col(html_col) if html_col else lit(None).cast("string")
    parsed = pages.select(
        col(id_col).alias("page_id"), col(url_col).alias("url"), html.alias("html")
    )
    parsed = parsed.select(
        "page_id",
        "url",
        *_url_columns(col("url")),
        urls.alias_tags(col("html")).alias("tags"),
    )

    with scratch_tables(pages.sparkSession, "url-filter") as store:
        indexed = store(parsed.withColumn("row", monotonically_increasing_id()))
        tags = indexed.select("url", explode("tags").alias("tag"))
        aliases = tags.select("url", urls.alias_reference(col("tag")).alias("target"))
        if redirects is not None:
            aliases = aliases.unionByName(redirects.select("url", "target"))
        links = store(
            aliases.dropna()
            .distinct()
            .withColumn("target", urls.resolve_url(col("url"), col("target")))
        )

        link_urls = links.select(explode(array("url", "target")).alias("url")).select(
            *_url_columns(col("url"))
        )
        all_urls = store(indexed.select(*link_urls.columns).union(link_urls).distinct())
        matches = store(_match_rules(all_urls, store(_normalize_rules(rules))))
        blocked = salted_join(
            all_urls, matches.filter(col("verdict") == BLOCK), ["place"], ["node"]
        )

        joined = salted_join(indexed, matches, ["place"], ["row"], "left").withColumn(
            "node", coalesce("node", "place")
        )
        joined = salted_join(
            joined, _propagate_blocks(blocked, links, store), ["node"], ["row"], "left"
        )
        inherited = when(col("rule").isNull(), col("blocked_by"))
        verdict = coalesce(
            "verdict", when(inherited.isNotNull(), BLOCK).otherwise(ALLOW)
        )
        columns = [
            "page_id",
            "host",
            "path",
            "rule",
            verdict.alias("verdict"),
            inherited.alias("inherited_rule"),
        ]
        return materialize_table(joined.select(*columns), "url-verdicts")
