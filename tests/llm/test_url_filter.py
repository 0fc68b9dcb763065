"""All URLs and pages in these tests are synthetic."""

from itertools import product
from random import Random
from urllib.parse import urljoin

import pytest

from candlemill.errors import InvalidArgumentError
from candlemill.llm.page_links import (
    header_targets,
    extract_http_redirects,
    link_targets,
)
from candlemill.llm.url_filter import drop_blocked_pages, classify_urls
from candlemill.llm.urls import (
    RULE_SCHEMA,
    extract_host,
    find_longest_matching_rules,
    extract_path,
    normalize_url,
)
from candlemill.operators import salting
from tests.llm.samples import CONFLICTING_COLUMNS, make_df
from tests.samples import collect_sorted_rows

LINK_SCHEMA = "url string, target string"
RULES = [
    ("block", "bad.example", ""),
    ("allow", "good.bad.example", "/"),
    ("block", "mixed.example", "/x"),
]


def reference_verdicts(
    urls: list[str], rules: list[tuple], links: list[tuple]
) -> list[tuple]:
    """Compute expected verdicts by brute force: match every rule against every URL and traverse its links."""

    def match_rule(url: str) -> tuple:
        host, slash, rest = url.removeprefix("https://").partition("/")
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[1]}") and (slash + rest).startswith(r[2])
        ]
        best = max(
            matches,
            key=lambda r: (len(r[1] + r[2]), len(r[1]), r[0] == "allow"),
            default=None,
        )
        return (best[0], best[1] + best[2]) if best else (None, None)

    def classify(url: str) -> tuple:
        (action, rule), aliases = match_rule(url), {url}
        while not action and (
            neighbors := {
                node for link in links if aliases & set(link) for node in link
            }
            - aliases
        ):
            aliases |= neighbors
        blocked_by = min(
            (name for act, name in map(match_rule, aliases) if act == "block"),
            default=None,
        )
        return url, rule, "block" if blocked_by else "allow", blocked_by

    verdicts = {url: classify(url) for url in set(urls)}
    return sorted(verdicts[url] for url in urls)


def test_parses_and_normalizes_edge_case_urls(spark):
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        (
            "HTTP://WWW.É.Example/A/b?c=://d#e",
            "www.É.example",
            "/A/b",
            "https://www.É.example/A/b?c=://d",
        ),
        ("a.example/x", "", "", None),
        ("file:///x", "", "/x", None),
        ("http://a.example#/x?y", "a.example", "", "https://a.example/"),
        (
            "http://a.example:81?utm_source=x&&b=1&gclid",
            "a.example:81",
            "",
            "https://a.example:81/?b=1",
        ),
        (
            "http://me@a.example.:80/\n?utm_term=1",
            "me@a.example.:80",
            "/\n",
            "https://a.example/\n",
        ),
    ]
    urls = make_df(spark, [case[:1] for case in cases], "url string")
    assert (
        collect_sorted_rows(
            urls.select(
                "url", extract_host("url"), extract_path("url"), normalize_url("url")
            )
        )
        == cases
    )


def test_normalizes_dot_segments_and_percent_encoding(spark):
    paths = [
        "/" + "/".join(parts)
        for n in range(1, 6)
        for parts in product(["a", ".b", ".", ".."], repeat=n)
    ]
    expected = {
        path: urljoin("https://a.example", path).removeprefix("https://a.example")
        for path in paths
    } | {
        "/%65%6E/%2f%c3%a9%7e?%71=%3d&%75tm_id=1": "/en/%2F%C3%A9~?q=%3D",
        "/%2565/%/%zz/%00/%6": "/%2565/%/%zz/%00/%6",
        "/a/%2e%2E/b//../c": "/b/c",
        "/a" * 20_000 + "/.." * 19_999: "/a/",
    }
    urls = make_df(
        spark, [(f"http://a.example{path}",) for path in expected], "url string"
    )
    actual = dict(collect_sorted_rows(urls.select("url", normalize_url("url"))))
    assert actual == {
        f"http://a.example{path}": f"https://a.example{normalized}"
        for path, normalized in expected.items()
    }


def test_blocks_equivalent_forms_of_blocked_path(spark):
    verdicts = {
        "/%78": "block",
        "/y/../x/1": "block",
        "/y/%2E%2e/x": "block",
        "/y%2F..%2Fx": "allow",
        "/X": "allow",
    }
    urls = make_df(
        spark, [(f"http://mixed.example{path}",) for path in verdicts], "url string"
    )
    classified_df = classify_urls(
        urls, make_df(spark, RULES, RULE_SCHEMA), make_df(spark, [], LINK_SCHEMA)
    )
    assert dict(collect_sorted_rows(classified_df, "path", "verdict")) == verdicts


@pytest.mark.parametrize(
    ("header", "paths"),
    [
        (
            'Link: </s>; rel=preload, </a,b>; title="x, y"; REL="Canonical alternate"',
            ["/a,b"],
        ),
        (
            'link: </no>; title="; rel=canonical"; rel=next\r\nLink: <yes>;rel=canonical',
            ["/b/yes"],
        ),
        (
            "Refresh: 0; url=/next\r\nX-Link: </no>; rel=canonical\r\nLocation: /no",
            ["/next"],
        ),
        ('Refresh: 30\r\nLink: <; rel="canonical', []),
    ],
)
def test_extracts_canonical_and_refresh_targets_from_headers(header, paths):
    actual = header_targets("http://a.example/b/page", f"HTTP/1.1 200 OK\r\n{header}")
    assert actual == [f"http://a.example{path}" for path in paths]


@pytest.mark.parametrize(
    ("html", "targets"),
    [
        (
            "<LINK href='../c?a=1&amp;b' REL='alternate Canonical'>",
            ["http://a.example/c?a=1&b"],
        ),
        (
            '<link rel=canonical href=p><base href="//b.example/q/"><base href="/no/">',
            ["http://b.example/q/p"],
        ),
        (
            """<meta http-equiv=Refresh content="0; URL='https://b.example/' x">""",
            ["https://b.example/"],
        ),
        ('<meta content="5,next" http-equiv="refresh">', ["http://a.example/b/next"]),
        (
            '<meta http-equiv="refresh" content="30"><link rel=canonical href><link rel=stylesheet href=s>',
            [],
        ),
        (
            "<!-- <link rel=canonical href=x> --><script>'<link rel=canonical href=y>'</script><![odd]>",
            [],
        ),
        (
            '<link rel=canonical href="javascript:go()"><link rel=canonical href="http://[broken">',
            [],
        ),
    ],
)
def test_extracts_canonical_and_refresh_targets_from_html(html, targets):
    assert link_targets("http://a.example/b/page", html) == targets


def test_extracts_redirects_from_archived_responses(spark):
    headers = [
        "HTTP/1.1 301 Moved\r\nContent-Location: /no\r\nlocation: ../c",
        "HTTP/2 308\r\nLocation://b.example",
    ]
    headers += [
        "HTTP/1.1 201 Created\r\nLocation: /new",
        "HTTP/1.1 302 Found",
        "",
        None,
    ]
    records = make_df(
        spark,
        [("http://a.example/b/", header) for header in headers],
        "url string, http_headers string",
    )
    assert collect_sorted_rows(extract_http_redirects(records), "target") == [
        ("http://a.example/c",),
        ("http://b.example",),
    ]


def test_selects_longest_matching_rule_and_prefers_allow_on_ties(spark):
    rules = [
        ("block", "A.example", None),
        ("allow", "example", "/long/"),
        ("block", "b.example", "/lon"),
    ]
    rules += [
        ("allow", "c.example", "/"),
        ("block", "c.example", "/"),
        ("block", None, "/"),
        ("block", "", ""),
    ]
    urls = [
        "x://a.example",
        "x://s.a.example/long/1",
        "x://ba.example/",
        "x://b.example/long/",
        "x://c.example/",
        "",
    ]
    assert collect_sorted_rows(
        find_longest_matching_rules(
            make_df(spark, zip(urls), "url string"), make_df(spark, rules, RULE_SCHEMA)
        )
    ) == [
        ("x://a.example", "a.example", "block"),
        ("x://b.example/long/", "b.example/lon", "block"),
        ("x://c.example/", "c.example/", "allow"),
        ("x://s.a.example/long/1", "example/long/", "allow"),
    ]
    with pytest.raises(InvalidArgumentError):
        find_longest_matching_rules(
            make_df(spark, [], "url string"),
            make_df(spark, [("deny", "a.example", "/")], RULE_SCHEMA),
        )


@pytest.mark.parametrize(
    "broadcast_bytes", [salting.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_block_verdicts_propagate_through_chains_cycles_and_hubs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(salting, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 20)
    rng = Random(1)
    hosts = ["bad", "www.bad", "good.bad", "mixed", *["other"] * 12]
    urls = [
        f"https://{rng.choice(hosts)}.example/{rng.choice('xy')}{number}"
        for number in range(200)
    ]
    chain = [f"https://short.example/{step}" for step in range(20)]
    links = [tuple(rng.sample(urls, 2)) for _ in range(70)] + [
        (url, urls[0]) for url in urls[:30]
    ]
    links += [
        *zip(chain, [*chain[1:], "https://bad.example/never-crawled"], strict=True),
        (chain[5], chain[0]),
    ]
    crawled_urls = [*urls, *chain, *[chain[0]] * 100]
    classified_df = classify_urls(
        make_df(spark, zip(crawled_urls), "url string"),
        make_df(spark, RULES, RULE_SCHEMA),
        make_df(spark, links, LINK_SCHEMA),
    )
    expected = reference_verdicts(crawled_urls, RULES, links)
    assert len({(rule is None, verdict) for _, rule, verdict, _ in expected}) == 4
    assert (
        collect_sorted_rows(classified_df, "url", "rule", "verdict", "blocked_by")
        == expected
    )


def test_drops_pages_blocked_via_canonical_links_and_redirects(spark):
    blocked_link = '<link rel="canonical" href="http://bad.example/1">'
    allowed_pages = [
        (None, blocked_link),
        ("", ""),
        ("http://good.bad.example/", blocked_link),
        ("http://other.example/", None),
        ("http://other.example/", None),
        (
            f"http://{'a.' * 50_000}example/",
            '<a href="http://bad.example/1">an ordinary link</a>',
        ),
    ]
    blocked_pages = [
        (
            "http://mirror.example/1",
            "long " * 200_000
            + blocked_link
            + '<link rel=canonical href="//good.bad.example/">',
        ),
        ("https://MIRROR.example/1?utm_source=feed#top", ""),
        ("http://mirror.example/2", '<meta http-equiv="refresh" content="0;url=1">'),
        ("http://short.example/a", None),
        ("http://bad.example.:80/2", None),
    ]
    pages = make_df(spark, allowed_pages + blocked_pages, "url string, html string")
    redirects = make_df(
        spark,
        [
            ("http://short.example/a", "http://mirror.example/2"),
            (None, None),
            ("", "x"),
        ],
        LINK_SCHEMA,
    )
    filtered_df = drop_blocked_pages(
        pages, make_df(spark, RULES, RULE_SCHEMA), redirects
    )
    assert filtered_df.columns == pages.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        make_df(spark, allowed_pages, "url string, html string")
    )


def test_url_matching_normalized_form_of_another_is_not_duplicated(spark):
    urls = make_df(
        spark, [("http://a.example../",), ("https://a.example./",)], "url string"
    )
    classified_df = classify_urls(
        urls,
        make_df(spark, [("block", "example.", "/")], RULE_SCHEMA),
        make_df(spark, [], LINK_SCHEMA),
    )
    assert collect_sorted_rows(classified_df, "rule", "verdict") == [
        (None, "block"),
        ("example./", "block"),
    ]


def test_handles_empty_rules_and_empty_input(spark):
    urls = make_df(spark, [("http://a.example/b", "old")], "url string, verdict string")
    empty_links = make_df(spark, [], LINK_SCHEMA)
    classified_df = classify_urls(urls, make_df(spark, [], RULE_SCHEMA), empty_links)
    assert collect_sorted_rows(classified_df) == [
        (
            "http://a.example/b",
            "allow",
            *CONFLICTING_COLUMNS,
            "a.example",
            "/b",
            None,
            None,
        )
    ]
    assert classify_urls(
        urls.limit(0), make_df(spark, RULES, RULE_SCHEMA), empty_links
    ).isEmpty()
