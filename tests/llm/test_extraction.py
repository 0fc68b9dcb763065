"""Tests for main text extraction. All HTML pages are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest

from candlemill.errors import TrainingError
from candlemill.llm.dom import INLINE, extract_lines, parse_html
from candlemill.llm.extraction import (
    Extractor,
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from candlemill.llm.tree_model import Forest
from tests.llm.samples import make_df, random_text
from tests.samples import collect_sorted_rows

LABELLED_SCHEMA = "html string, main_text string"


def page(seed: int) -> tuple[str, str]:
    rng = Random(seed)

    def make_text(max_words: int) -> str:
        return f"{random_text(rng, rng.randint(1, max_words))} {rng.random()}"

    title = make_text(6)
    paragraphs = [make_text(rng.choice((1, 80))) for _ in range(rng.randint(1, 6))]
    open_tag, close_tag = rng.choice(
        (("<article>", "</article>"), ('<div class="post">', "</div>"))
    )
    block_ad = rng.choice(("", f'<div class="ad"><p>{make_text(20)}</p></div>'))
    inline_ad = rng.choice((" ", f' <span class="ad">{make_text(4)}</span> '))
    body = block_ad.join(
        f"<p>{paragraph.replace(' ', inline_ad, 1)}</p>" for paragraph in paragraphs
    )
    html = (
        f'<ul><li><a href="/">{make_text(2)}</a><li><a href="/">{make_text(2)}</a></ul><div id="cookieNotice">{make_text(30)}</div>'
        f'{open_tag}<h1>{title}</h1>{body}{close_tag}<section class="comments"><div><p>{make_text(200)}</p></div></section>'
        f"<aside><p>{make_text(50)}</p></aside><footer>{make_text(9)}</footer>"
    )
    return html, "\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def extractor(spark) -> Extractor:
    return train_extractor(
        make_df(
            spark,
            [*map(page, range(80)), (None, "x"), ("<p>x", None), ("", "")],
            LABELLED_SCHEMA,
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;&amp;&#233;<p> e <br>f", ["a bc d &é", "e", "f"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p>seen',
            ["seen"],
        ),
        ("<p><b>open<p>next</b> on</p></div>after", ["open", "next on", "after"]),
        (
            '<div>a<div hidden><p>no</p></div>b<span style="display: none">no</span></div>',
            ["ab"],
        ),
        ("<table><tr><td>1<td>2<tr><td>3</table>1 < 2", ["1", "2", "3", "1 < 2"]),
        (
            '<p>a<i class="ad">b</i> <i class="ad">c</i>d <i class="icon-search"></i>e',
            ["ab cd e"],
        ),
        ("<![odd]><p hidden>no<p>yes", ["yes"]),
        pytest.param(f"a&#{'9' * 5000};b", ["a\ufffdb"], id="endless reference"),
    ],
)
def test_parses_html_into_plain_text_blocks(html, blocks):
    assert extract_lines(parse_html(html)) == blocks


def test_inline_boilerplate_gets_own_node_and_heading_anchor_is_not_boilerplate():
    html = '<section id="share-prices"><h2>Share prices</h2><p>a <ins class="ad">b</ins> <b class="c">d</b></section>'
    html += '<div id="comments"><h2>Comments</h2><code><span class="comment">e</span></code></div>'
    hints = [(node.tag, node.hint) for node in parse_html(html) if node.hint != "plain"]
    assert hints == [("section", "anchor"), (INLINE, "furniture"), ("div", "furniture")]


def test_message_passing_matches_brute_force_enumeration():
    parents = np.array([-1, 0, 0, 1, 1, 4, -1, 6])
    nodes = np.arange(8)
    weights = np.random.default_rng(0).normal(0, 2, (8, 2, 2))
    states = np.array([(*assignment, 1) for assignment in product((0, 1), repeat=8)])
    scores = np.exp(weights[nodes, states[:, parents], states[:, :-1]].sum(axis=1))
    forest = Forest(parents, nodes, nodes)
    assert forest.marginals(weights) == pytest.approx(
        scores @ states[:, :-1] / scores.sum()
    )
    assert forest.sum_product(weights)[1] == pytest.approx(np.log(scores.sum()))


def test_extracts_exact_main_text_from_unseen_pages(spark, extractor):
    extracted_df = extract_main_text(
        make_df(spark, map(page, range(100, 200)), LABELLED_SCHEMA), extractor
    )
    assert extracted_df.filter("text = main_text").count() >= 98


def test_handles_edge_case_pages_and_empty_input(spark, extractor):
    paragraphs = [
        f"Paragraph number {number} of a very long article." for number in range(5000)
    ]
    long_page = f"<article><h1>Title</h1><p>{'<p>'.join(paragraphs)}"
    cases = [
        (None, ""),
        ("", ""),
        ("", ""),
        ("<div>" * 3000, ""),
        (long_page, "\n".join(["Title", *paragraphs])),
    ]
    pages_df = make_df(
        spark, [(*case, "old") for case in cases], f"{LABELLED_SCHEMA}, text string"
    )
    extracted_df = extract_main_text(pages_df, extractor)
    assert extracted_df.columns == pages_df.columns and extracted_df.filter(
        "text = main_text"
    ).count() == len(cases)
    assert extract_main_text(pages_df.limit(0), extractor).isEmpty()
    with pytest.raises(TrainingError):
        train_extractor(pages_df.limit(0))


def test_label_by_markup_requires_one_unambiguous_main_element(spark):
    pages = [
        "<nav>n</nav><article><p>a<aside>s</aside><p>b</article>",
        "<main>m</main>",
        "<p>plain",
        None,
    ]
    pages.append(
        '<article><p>a<section id="discussion">ours, or the readers?</section></article>'
    )
    labelled_df = label_by_markup(
        make_df(spark, [(html,) for html in pages], "html string")
    )
    assert collect_sorted_rows(labelled_df, "main_text") == [
        (None,),
        (None,),
        (None,),
        ("a\nb",),
        ("m",),
    ]
