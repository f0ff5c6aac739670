"""Apply URL allow and block rules and propagate blocks to aliases, using only DataFrame functions.

URLs connected by a redirect or a canonical link are aliases of the same page, so each connected component of those
edges is an alias group. One blocked URL blocks its whole group, except for URLs that a rule explicitly allows.
Allow verdicts don't propagate, since any page could then bypass a block by pointing to an allowed URL.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    greatest,
    ifnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from caudal.llm.components import find_connected_components, add_component_roots
from caudal.operators.joins import Lookup
from caudal.storage.workspace import Scratch, materialize

# Domain names have at most this many labels, so no rule can specify more.
MAX_HOST_LABELS = 127

_HOST_PATTERN = r"://([^/?#]*)"
_PATH_PATTERN = r"://[^/?#]*([^?#]*)"
_QUERY_PATTERN = r"://[^?#]*(\?[^#]+)?"

# Comments and scripts are matched outside the capture group, so that tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?\s*canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?\s*([^"'\s]+)"""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return _lower_ascii(_extract_or_empty(url, _HOST_PATTERN))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if missing."""
    return _extract_or_empty(url, _PATH_PATTERN)


def extract_url_aliases(url: Column, html: Column) -> Column:
    """Extract the targets of a page's canonical links and meta refresh tags as absolute URLs."""
    tags = array_remove(regexp_extract_all(html, lit(_HEAD_TAG_PATTERN), 1), "")
    hrefs = transform(
        tags,
        lambda tag: concat(
            _extract_or_empty(tag, _CANONICAL_LINK_PATTERN),
            _extract_or_empty(tag, _META_REFRESH_PATTERN),
        ),
    )
    unescaped = transform(
        array_remove(hrefs, ""), lambda href: replace(href, lit("&amp;"), lit("&"))
    )
    return transform(unescaped, lambda href: _resolve_url(href, url))


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply ``rules`` (``verdict``, ``host``, ``path``) to each page (``page_id``, ``url``, ``html``) and its aliases.

    A rule matches URLs on its host or any subdomain by path prefix. The longest match applies, with ties resolved
    in favour of ``allow``. Aliases come from the pages' HTML and from ``redirects`` (``url``, ``target``). Alias
    chains may pass through URLs that are not in ``pages``. URLs that differ only in scheme or fragment are equivalent.

    Returns ``page_id``, ``host``, ``path``, the applied ``rule`` and the ``verdict``. A page with no matching rule is
    allowed unless it has a blocked alias; ``blocked_alias`` then holds the lexicographically smallest one.

    A null URL or one without ``://`` has an empty host and path and no aliases. Null HTML declares no aliases. Every
    row is evaluated, including duplicates and null ids. Rules with no host or an unknown verdict are ignored, and a
    null path is treated as empty. Other columns are ignored, and empty input returns no rows.
    """
    url, rule_index = col("url"), _RuleIndex(rules)
    with Scratch() as scratch:
        parsed_pages = scratch.store(
            pages.select(
                monotonically_increasing_id().alias("row_key"),
                "page_id",
                url_host(url).alias("host"),
                url_path(url).alias("path"),
                _normalize_url(url).alias("node"),
                transform(extract_url_aliases(url, col("html")), _normalize_url).alias(
                    "targets"
                ),
            )
        )
        edges = parsed_pages.select("node", explode("targets").alias("target"))
        if redirects is not None:
            edges = edges.union(
                redirects.select(_normalize_url(url), _normalize_url(col("target")))
            )
        aliases = scratch.store(add_component_roots(find_connected_components(edges)))

        parsed_aliases = aliases.withColumns(
            {"host": url_host(col("node")), "path": url_path(col("node"))}
        )
        blocked_components = (
            rule_index.judge(parsed_aliases)
            .filter("NOT allows")
            .groupBy("component")
            .agg(F.min("node").alias("alias"))
        )
        blocked_nodes = (
            Lookup(blocked_components, ["component"]).join(aliases).drop("component")
        )
        evaluated_pages = rule_index.judge(
            Lookup(blocked_nodes, ["node"])
            .join(parsed_pages.drop("targets"), "left")
            .drop("node")
        )
        return materialize(
            evaluated_pages.selectExpr(
                "page_id",
                "host",
                "path",
                "rule",
                "IF(ifnull(allows, alias IS NULL), 'allow', 'block') AS verdict",
                "IF(rule IS NULL, alias, NULL) AS blocked_alias",
            )
        )


class _RuleIndex:
    """Indexes rules so that URLs can be matched with equi-joins, regardless of the number of rules per host."""

    def __init__(self, rules: DataFrame):
        valid_rules = rules.filter(
            "verdict IN ('allow', 'block') AND host != ''"
        ).select(
            _lower_ascii(col("host")).alias("domain"),
            ifnull("path", lit("")).alias("prefix"),
            (col("verdict") == "allow").alias("allows"),
        )
        lengths = valid_rules.groupBy("domain").agg(
            collect_set(length("prefix")).alias("lengths")
        )
        verdicts = valid_rules.groupBy("domain", "prefix").agg(
            F.max("allows").alias("allows")
        )
        self._lengths = Lookup(lengths, ["domain"])
        self._verdicts = Lookup(verdicts, ["domain", "prefix"])

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add the best matching ``rule`` and its ``allows`` flag, or nulls if no rule matches.

        Rows in ``urls`` must be distinct and have ``host`` and ``path`` columns.
        """
        labels = split("host", r"\.")
        domains = urls.select(
            "*",
            explode(sequence(lit(1), least(size(labels), lit(MAX_HOST_LABELS)))).alias(
                "depth"
            ),
        ).withColumn("domain", expr("substring_index(host, '.', -depth)"))
        # Always keep the top-level domain row, so that URLs with no matching rule aren't dropped.
        prefixes = (
            self._lengths.join(domains, "left")
            .filter("lengths IS NOT NULL OR depth = 1")
            .withColumn("length", explode_outer("lengths"))
            .withColumn("prefix", expr("left(path, length)"))
        )
        rank_expr = "struct(length(domain || prefix), allows, domain || prefix AS rule)"
        candidates = self._verdicts.join(prefixes, "left")
        best_matches = candidates.groupBy(*urls.columns).agg(
            expr(f"max(IF(allows IS NULL, NULL, {rank_expr})) AS best")
        )
        return best_matches.select(*urls.columns, "best.rule", "best.allows")


def _normalize_url(url: Column) -> Column:
    """Normalize the URL to the ``http`` scheme and strip its fragment; null if it has no host."""
    host, path = url_host(url), url_path(url)
    normalized = concat(
        lit("http://"),
        host,
        when(path == "", "/").otherwise(path),
        _extract_or_empty(url, _QUERY_PATTERN),
    )
    return when(host != "", normalized)


def _resolve_url(href: Column, base: Column) -> Column:
    """Resolve ``href`` to an absolute URL; null for schemes such as ``mailto:`` and for fragment-only links."""
    origin = concat(lit("http://"), url_host(base))
    path = url_path(base)
    base_dir = when(href.startswith("/"), "").otherwise(
        concat(_extract_or_empty(path, r"(?s)^(.*)/"), lit("/"))
    )
    resolved_path = _remove_dot_segments(
        concat(base_dir, _extract_or_empty(href, r"^([^?#]*)"))
    )
    return (
        when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), href)
        .when(href.rlike(r"^(#|[A-Za-z][A-Za-z0-9+.-]*:)"), None)
        .when(href.startswith("//"), concat(lit("http:"), href))
        .when(href.startswith("?"), concat(origin, path, href))
        .otherwise(
            concat(origin, resolved_path, _extract_or_empty(href, r"(?s)([?#].*)"))
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(concat(acc, array(segment)))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def _extract_or_empty(text: Column, pattern: str) -> Column:
    return ifnull(regexp_extract(text, pattern, 1), lit(""))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
