"""Column expressions to parse and resolve URLs, and to extract the aliases that a page declares."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Query parameters used only for traffic attribution.
_TRACKING = r"(?:utm_[^&=]*|gclid|fbclid)"
# A tag match fails at the next "<", which keeps the search linear on malformed markup.
_LINK_OR_META = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*+>)"
)


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    raw_host = coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit(""))
    return translate(raw_host, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def resource_key(url: Column) -> Column:
    """Return a hash of the normalized URL, or null for a URL without a host.

    Normalization drops the scheme, default ports, tracking parameters, the fragment and a bare ``/`` path.
    """
    query = concat(lit("&"), regexp_extract(url, r"^[^?#]*\?([^#]*)", 1))
    normalized = concat_ws(
        " ",
        regexp_replace(host(url), r":(?:80|443)\z", ""),
        regexp_replace(path(url), r"\A/\z", ""),
        regexp_replace(query, rf"&(?:{_TRACKING}=[^&]*)?(?=&|\z)", ""),
    )
    return when(host(url) != "", substring(unhex(sha2(normalized, 256)), 1, 16))


def _remove_dot_segments(absolute_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(absolute_path, r"(/\.\.?)\z", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL (RFC 3986, section 5.2)."""
    origin = regexp_extract(base, r"^[^?#]*?://[^/?#]*", 0)
    ref_path, suffix = (
        regexp_extract(reference, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = coalesce(
        nullif(regexp_extract(path(base), r"(?s)^.*/", 0), lit("")), lit("/")
    )
    merged = when(ref_path.startswith("/"), ref_path).otherwise(
        concat(base_dir, ref_path)
    )
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            concat(substring_index(base, "//", 1), reference),
        )
        .when(reference.startswith("?"), concat(origin, path(base), reference))
        .when(ref_path == "", base)
        .otherwise(concat(origin, _remove_dot_segments(merged), suffix))
    )


def _attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|[^\s>]*)""", 1)
    return replace(regexp_replace(value, r"""^["']""", ""), lit("&amp;"), lit("&"))


def alias_tags(html: Column) -> Column:
    """Extract the ``link`` and ``meta`` tags that may declare an alias, ignoring comments and scripts."""
    tags = regexp_extract_all(html, lit(_LINK_OR_META), 1)
    return F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh"))


def alias_reference(tag: Column) -> Column:
    """Extract the unresolved target of a canonical link or refresh redirect; null for any other tag."""
    is_canonical = tag.rlike("(?i)^<link") & _attribute(tag, "rel").rlike(
        r"(?i)(?:^|\s)canonical(?:\s|$)"
    )
    is_redirect = tag.rlike("(?i)^<meta") & (
        lower(_attribute(tag, "http-equiv")) == "refresh"
    )
    destination = regexp_extract(
        _attribute(tag, "content"), r"""(?i)[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""", 1
    )
    reference = when(is_canonical, _attribute(tag, "href")).when(
        is_redirect, destination
    )
    return nullif(btrim(reference, lit(string.whitespace)), lit(""))
