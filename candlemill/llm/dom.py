"""Parse HTML into a simplified block-level DOM tree and compute features for its nodes."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby, pairwise

TEXT, INLINE = "#text", "#inline"

# HTML elements by rendering behaviour: blocks, line breaks, void elements, and elements not rendered as text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BREAK_TAGS = frozenset({"br", "hr"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in tags, classes, ids and roles: boilerplate markers, ambiguous words that just as often name parts of an
# article, and content markers.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement alert aside banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies copyright dialog foot footer form login masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo replies reply share sidebar signup sponsor sponsored"
    " subscribe toolbar widget".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "discussion recommended related search side social tags".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Node:
    """A block element, an inline element that may be boilerplate, or a text node. The root's text is the page title.

    ``parent`` is an index into the page's nodes, and the counts cover the subtree. Text nodes separated only by such
    an inline element share a ``line``, and ``gaps`` flags a text node's leading and trailing whitespace.
    """

    tag: str
    parent: int
    hint: str = "plain"
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    blocks: int = 0
    has_title: bool = False
    line: int = 0
    gaps: tuple[bool, bool] = (False, False)


def feed(parser: HTMLParser, html: str) -> None:
    """Feed a complete page to the parser and close it."""
    # HTMLParser raises on unknown marked sections, which are just comments, and on overlong numeric references.
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html.replace("<![", "<! [")))
    parser.close()


def parse_html(html: str) -> list[Node]:
    """Return a page's nodes in document order, root first. Any string is accepted; malformed markup is repaired."""
    builder = _DomBuilder()
    feed(builder, html)
    builder.end_block()
    for node in reversed(builder.nodes[1:]):
        parent = builder.nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.blocks += node.blocks
        parent.has_title |= node.has_title
    return builder.nodes


def extract_lines(nodes: Iterable[Node]) -> list[str]:
    """Join the text nodes in ``nodes`` into lines."""
    lines = []
    for _, (first, *rest) in groupby(
        (node for node in nodes if node.tag == TEXT), lambda text_node: text_node.line
    ):
        fragments = (
            " " * (left.gaps[1] or right.gaps[0]) + right.text
            for left, right in pairwise([first, *rest])
        )
        lines.append(first.text + "".join(fragments))
    return lines


def features(nodes: list[Node]) -> list[list[str]]:
    """Return each node's features: markup, length, link density, share of non-link text, and sibling position."""
    text_lengths = _non_link_text_lengths(nodes)
    largest_child: dict[int, int] = {}
    for index, node in enumerate(nodes):
        if (
            text_lengths[index]
            > text_lengths[largest_child.setdefault(node.parent, index)]
        ):
            largest_child[node.parent] = index
    first_title = next(
        (
            index
            for index, node in enumerate(nodes)
            if node.tag == "h1" and node.has_title
        ),
        None,
    )

    node_features = [["root"]]
    for index, node in enumerate(nodes[1:], 1):
        parent = nodes[node.parent]
        largest_index = largest_child[node.parent]
        link_density = -(-4 * node.link_chars // node.chars) if node.chars else "empty"
        position = (
            "heaviest"
            if index == largest_index
            else "before" if index < largest_index else "after"
        )
        title_relation = (
            "holds"
            if node.has_title
            else "none" if first_title is None else index > first_title
        )
        largest_sibling = nodes[largest_index]
        main_child = nodes[largest_child.get(index, index)]
        category = _tag_category(node)
        text_share = min(4 * text_lengths[index] // max(text_lengths[0], 1), 4)
        node_features.append(
            [
                f"tag {node.tag}",
                f"in {parent.tag} {node.tag}",
                f"hint {node.hint}",
                f"hints {parent.hint} {node.hint} {category}",
                f"made of {_tag_category(main_child)} {node.hint} {link_density}",
                f"chars {category} {node.chars.bit_length() // 2}",
                f"links {link_density}",
                f"links {category} {link_density} {min(node.blocks, 3)}",
                f"share {category} {text_share}",
                f"share {node.hint} {text_share}",
                f"title {title_relation} {node.hint}",
                f"title {title_relation} {parent.has_title} {category}",
                f"place {position} {largest_sibling.hint} {largest_sibling.blocks > 1}",
                f"place {position} {largest_sibling.has_title} {largest_sibling.blocks > 1} {category}",
            ]
        )
    return node_features


def _non_link_text_lengths(nodes: list[Node]) -> list[int]:
    """Count the non-link characters in each subtree. Boilerplate is down-weighted in its ancestors' counts."""
    counts = [node.chars - node.link_chars if node.tag == TEXT else 0 for node in nodes]
    for index, node in reversed(list(enumerate(nodes))[1:]):
        counts[node.parent] += counts[index] // (
            8 if node.hint == "furniture" and not node.has_title else 1
        )
    return counts


def _tag_category(node: Node) -> str:
    return (
        "container" if node.tag in ("div", "section", "td", "tr", "table") else node.tag
    )


class _DomBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("root", -1)]
        # Stack of open elements, each with the index of the node that owns its text, or None if the text is hidden.
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_chars = self._line = 0
        # Id words by node index, for ids that may be heading slugs. A slug says nothing about the node's role.
        self._anchors: dict[int, list[str]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BREAK_TAGS and self._open[-1][1] is not None:
            self.end_block()
        if tag in _BREAK_TAGS or tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag == "a" and self._open[-1][0] == "a":
            self._pop()
        if tag in _BLOCK_TAGS and (
            self._open[-1][1] is not None or self._open[-1][0] in ("p", tag)
        ):
            self.handle_endtag("p")
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        attr_map, owner = dict(attrs), self._open[-1][1]
        if (
            tag in _IGNORED_TAGS
            or "hidden" in attr_map
            or _HIDDEN_STYLE.search(attr_map.get("style") or "")
        ):
            owner = None
        elif owner is not None and (tag in _BLOCK_TAGS or attr_map or "-" in tag):
            owner = self._enter(tag, attr_map, owner)
        self._open.append((tag, owner))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        innermost, owner = self._open[-1]
        # A misnested inline end tag does not close the enclosing block.
        if self._open_tags[tag] and (
            tag in _BLOCK_TAGS
            or tag == "a"
            or innermost not in _BLOCK_TAGS
            or owner is None
        ):
            while self._pop() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._text.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0
        elif self._open[-1][0] == "title" and len(self._open) == 2:
            self.nodes[0].text += data

    def end_block(self) -> None:
        self._end_run()
        self._text, self._line = [], self._line + 1

    def _enter(self, tag: str, attr_map: dict[str, str | None], parent: int) -> int:
        """Return the index of the node owning an element's text. Inline elements get one only if possibly boilerplate."""
        id_words = _words(attr_map.get("id"))
        hint = _classify_name_hint(tag, *map(attr_map.get, ("class", "id", "role")))
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif (
            hint in ("plain", "content")
            or self._open_tags["pre"]
            or self._open_tags["code"]
        ):
            return parent
        else:
            self._end_run()
        is_heading = tag in _HEADING_TAGS or self.nodes[parent].tag in _HEADING_TAGS
        if (
            hint != "plain"
            and id_words
            and (is_heading or not _BOILERPLATE_WORDS.issuperset(id_words))
        ):
            self._anchors[len(self.nodes)] = id_words
        self.nodes.append(Node(tag if tag in _BLOCK_TAGS else INLINE, parent, hint))
        return len(self.nodes) - 1

    def _end_run(self) -> None:
        raw = "".join(self._text)
        if text := " ".join(raw.split()):
            owner = next(
                owner for _, owner in reversed(self._open) if owner is not None
            )
            link_chars = min(self._link_chars, len(text))
            gaps = (raw[0].isspace(), raw[-1].isspace())
            is_title = self.nodes[owner].tag == "h1" and link_chars < len(text)
            self.nodes.append(
                Node(
                    TEXT,
                    owner,
                    "plain",
                    text,
                    len(text),
                    link_chars,
                    1,
                    is_title,
                    self._line,
                    gaps,
                )
            )
            self._text, self._link_chars = [], 0
            if self._anchors and any(self._open_tags[tag] for tag in _HEADING_TAGS):
                self._mark_anchors(_words(text))

    def _mark_anchors(self, heading_words: list[str]) -> None:
        for _, owner in self._open[-4:]:
            if self._anchors.get(owner) == heading_words:
                self.nodes[owner].hint = "anchor"

    def _pop(self) -> str:
        tag, owner = self._open[-1]
        if tag in _BLOCK_TAGS and owner is not None:
            self.end_block()
        elif owner not in (None, self._open[-2][1]):
            self._end_run()
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag


def _words(text: str | None) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(text)] if text else []


def _classify_name_hint(*names: str | None) -> str:
    words = set(_words(" ".join(filter(None, names))))
    if words & _BOILERPLATE_WORDS:
        return "mixed" if words & _CONTENT_WORDS else "furniture"
    if "header" in words:
        return "content header" if words & _CONTENT_WORDS else "header"
    return (
        "vague"
        if words & _AMBIGUOUS_WORDS
        else "content" if words & _CONTENT_WORDS else "plain"
    )
