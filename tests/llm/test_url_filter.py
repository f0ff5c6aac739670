"""Tests for URL rule matching and block propagation to aliases. All URLs are synthetic."""

from collections import Counter

from pyspark.sql.functions import col

from caudal.llm.queries import URL_RULE_SCHEMA, URL_RULES
from caudal.llm.url_filter import extract_url_aliases, filter_urls
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import create_df, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_canonical_link_html(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head>'


def test_applies_longest_matching_rule_and_handles_edge_case_rows(spark):
    long_path = "/es/" + "x" * 100_000
    cases = {
        "https://A.Example.COM/en/1?x=/y#z": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "x://net/fr/a": ("net", "/fr/a", "net/fr/", "block"),
        "http://a.net/fr": ("a.net", "/fr", None, "allow"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://É.tie.test/a": ("É.tie.test", "/a", "tie.test", "allow"),
        "http://"
        + "a." * 500
        + "net"
        + long_path: ("a." * 500 + "net", long_path, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id, url, None) for page_id, url in enumerate(cases)]
    pages += [pages[0], (None, *pages[1][1:])]
    edge_case_rules = [
        ("block", "Tie.test", None),
        ("allow", "tie.test", ""),
        ("maybe", "a.net", "/"),
        ("block", None, ""),
    ]
    rules_df = create_df(
        spark, [*URL_RULES, *URL_RULES, *edge_case_rules], URL_RULE_SCHEMA
    )
    result_df = filter_urls(
        with_conflicting_columns(create_df(spark, pages, PAGES_SCHEMA)),
        with_conflicting_columns(rules_df),
    )
    assert Counter(collect_sorted_tuples(result_df)) == Counter(
        (page_id, *cases[url], None) for page_id, url, _ in pages
    )


def test_extracts_aliases_from_markup_variants_and_resolves_relative_urls(spark):
    cases = {
        make_canonical_link_html("https://b.test/x?a=1&amp;b=2"): [
            "https://b.test/x?a=1&b=2"
        ],
        "<LINK HREF=//b.test/x REL=Canonical>": ["http://b.test/x"],
        make_canonical_link_html("/top")
        + make_canonical_link_html("near?q"): [
            "http://a.test/top",
            "http://a.test/one/two/near?q",
        ],
        make_canonical_link_html("../../../up/./x")
        + make_canonical_link_html(".."): ["http://a.test/up/x", "http://a.test/one/"],
        make_canonical_link_html("?page=2"): ["http://a.test/one/two/three?page=2"],
        """<meta content="0; URL='/moved'" http-equiv="Refresh">""": [
            "http://a.test/moved"
        ],
        make_canonical_link_html("mailto:someone")
        + make_canonical_link_html("#top"): [None, None],
        f"<!-- {make_canonical_link_html('/a')} --><script>'{make_canonical_link_html('/b')}'</script><link rel=icon href=/c>": [],
        '<meta http-equiv="refresh" content="30"><!-- never closed '
        + "x" * 500_000: [],
    }
    pages_df = create_df(
        spark,
        [(n, "https://a.test/one/two/three?old", html) for n, html in enumerate(cases)],
        PAGES_SCHEMA,
    )
    aliases_df = pages_df.select(
        "page_id", extract_url_aliases(col("url"), col("html"))
    )
    assert collect_sorted_tuples(aliases_df) == list(enumerate(cases.values()))


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, as_on_a_cluster):
    blocked_url = "http://bad.net/es/1"
    pages = [
        (1, "https://bad.net/es/1#top", make_canonical_link_html("https://fine.com/")),
        (2, "https://fine.com/", None),
        (3, "https://mirror.test/a", make_canonical_link_html("https://fine.com")),
        (4, "https://short.test/1", None),
        (5, "https://short.test/1?other", None),
        (6, "https://loop.test/a", make_canonical_link_html("/b")),
        (7, "https://loop.test/b", make_canonical_link_html("/a")),
        (
            8,
            "https://self.test/",
            make_canonical_link_html("https://never-crawled.net/fr/"),
        ),
        (9, None, make_canonical_link_html(blocked_url)),
        *(
            (
                100 + n,
                f"https://crowd.test/{n % 50}",
                make_canonical_link_html("https://mirror.test/a"),
            )
            for n in range(100)
        ),
    ]
    redirects = [
        ("http://short.test/1", "http://hop.test/"),
        ("http://hop.test/", "http://mirror.test/a"),
        (None, blocked_url),
    ]
    redirects_df = create_df(spark, redirects, "url string, target string")
    result_df = filter_urls(
        create_df(spark, pages, PAGES_SCHEMA),
        create_df(spark, URL_RULES, URL_RULE_SCHEMA),
        redirects_df,
    )
    assert collect_sorted_tuples(
        result_df, "page_id", "rule", "verdict", "blocked_alias"
    ) == [
        (1, "net/es/", "block", None),
        (2, "com/", "allow", None),
        (3, None, "block", blocked_url),
        (4, None, "block", blocked_url),
        (5, None, "allow", None),
        (6, None, "allow", None),
        (7, None, "allow", None),
        (8, None, "block", "http://never-crawled.net/fr/"),
        (9, None, "allow", None),
        *((100 + n, None, "block", blocked_url) for n in range(100)),
    ]


def test_empty_pages_return_no_rows_and_empty_rules_allow_all_urls(spark):
    rules_df = create_df(spark, [], URL_RULE_SCHEMA)
    assert filter_urls(create_df(spark, [], PAGES_SCHEMA), rules_df).collect() == []
    assert collect_sorted_tuples(
        filter_urls(
            create_df(spark, [(1, "http://a.net/es/", "")], PAGES_SCHEMA), rules_df
        ),
        "verdict",
    ) == [("allow",)]
