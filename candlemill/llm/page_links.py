"""Extract the canonical links and redirects that declare a page to be an alias of another URL."""

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.dom import feed
from candlemill.llm.frames import sanitize_text

# A refresh value is a delay followed by the target URL, with an optional "url=" prefix and optional quotes.
_REFRESH = re.compile(
    r"""\s*+[0-9.]++[\s;,]++(?:url\s*+=\s*+)?+(?:'([^']*)|"([^"]*)|(.*))""", re.I | re.S
)
_REDIRECT_STATUS = re.compile(r"HTTP/\S+ +30[12378]\b")
_LINK_HEADER_PATTERN = r"(?i)\n(location|refresh|link):([^\r\n]*)"
# A Link header lists URLs, each followed by its parameters, whose values may be quoted (RFC 8288).
_LINK_VALUE = re.compile(r'<([^<>]*+)>((?:"[^"]*+"|[^",])*+)')
_LINK_PARAMETER = re.compile(r';\s*+([^\s;=]++)\s*+=\s*+("[^"]*+"|[^\s;]*+)')


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for every canonical link and meta refresh anywhere in each page's ``html``.

    Relative targets are resolved against the page's base URL. Non-HTTP(S) targets, markup inside comments or scripts,
    and pages with a null ``url`` or ``html`` are skipped.
    """

    @F.arrow_udf("array<string>")
    def targets_udf(urls: pa.Array, html: pa.Array) -> pa.Array:
        targets = [
            link_targets(url.as_py(), page.as_py())
            for url, page in zip(urls, html, strict=True)
        ]
        return pa.array(targets, pa.list_(pa.string()))

    candidates = pages.filter(
        F.col("url").isNotNull() & F.col("html").rlike("(?i)<link|http-equiv")
    )
    sanitized = candidates.select(
        sanitize_text("url").alias("url"), sanitize_text("html").alias("html")
    )
    return sanitized.select(
        "url", F.explode(targets_udf("url", "html")).alias("target")
    )


def extract_http_redirects(records: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for every HTTP(S) alias declared in an archived response's ``http_headers``.

    This covers redirect Location, Refresh and canonical Link headers. PDFs and images can only declare aliases this way.
    """

    @F.arrow_udf("array<string>")
    def targets_udf(urls: pa.Array, headers: pa.Array) -> pa.Array:
        targets = [
            header_targets(url.as_py(), block.as_py())
            for url, block in zip(urls, headers, strict=True)
        ]
        return pa.array(targets, pa.list_(pa.string()))

    candidates = records.filter(
        F.col("url").isNotNull() & F.col("http_headers").rlike(_LINK_HEADER_PATTERN)
    )
    return candidates.select(
        "url",
        F.explode(
            targets_udf(sanitize_text("url"), sanitize_text("http_headers"))
        ).alias("target"),
    )


def header_targets(url: str, headers: str) -> list[str]:
    """Return the distinct canonical and redirect HTTP(S) URLs declared by a response's status line and headers."""
    references = []
    for name, value in re.findall(_LINK_HEADER_PATTERN, headers):
        if name.lower() == "location" and _REDIRECT_STATUS.match(headers):
            references.append(value)
        elif name.lower() == "refresh":
            references.append(_refresh_target(value))
        elif name.lower() == "link":
            references += [
                target
                for target, parameters in _LINK_VALUE.findall(value)
                if _is_canonical(parameters)
            ]
    return _resolve_http_urls(url, references)


def link_targets(url: str, html: str) -> list[str]:
    """Return the distinct canonical and meta refresh HTTP(S) URLs declared in a page's HTML."""
    parser = _LinkFinder()
    feed(parser, html)
    return _resolve_http_urls(
        _resolve_url(url, parser.base or "") or url, parser.references
    )


class _LinkFinder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.base: str | None = None
        self.references: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in ("base", "link", "meta"):
            return
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if tag == "base" and self.base is None:
            self.base = attributes.get("href")
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            self.references.append(attributes.get("href", ""))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            self.references.append(_refresh_target(attributes.get("content", "")))


def _refresh_target(value: str) -> str:
    match = _REFRESH.match(value)
    return match[match.lastindex] if match else ""


def _is_canonical(parameters: str) -> bool:
    relations = next(
        (
            value
            for name, value in _LINK_PARAMETER.findall(parameters.lower())
            if name == "rel"
        ),
        "",
    )
    return "canonical" in relations.strip('"').split()


def _resolve_http_urls(base: str, references: list[str]) -> list[str]:
    targets = {
        _resolve_url(base, reference) for reference in references if reference.strip()
    }
    return sorted(
        target
        for target in targets
        if target.lower().startswith(("http://", "https://"))
    )


def _resolve_url(base: str, reference: str) -> str:
    try:
        return urljoin(base, reference.strip())
    except ValueError:
        return ""
