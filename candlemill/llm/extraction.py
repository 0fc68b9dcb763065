"""Extract the main text of web pages with a tree-structured graphical model.

Every block element, every inline element that may be boilerplate, and every text node has a binary label: whether it
contains main text. Pairwise potentials link each node to its parent, so a short line inside the article is kept, while
a long comment inside the comment section is dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.errors import TrainingError
from candlemill.llm.batches import text_slices
from candlemill.llm.dom import INLINE, TEXT, Node, features, extract_lines, parse_html
from candlemill.llm.frames import bounded_sample, sanitize_text
from candlemill.llm.tree_model import Forest


@dataclass(frozen=True)
class Extractor:
    """A trained extraction model: the feature names seen in training, and a 2 x 2 weight matrix for each."""

    features: pa.Array
    weights: np.ndarray

    def main_texts(self, pages: list[str]) -> list[str]:
        """Return each page's main text, built from the text nodes with a marginal probability above 0.5."""
        trees = [parse_html(html) for html in pages]
        marginals = _build_forest(_featurize_trees(trees), self.features).marginals(
            self.weights
        )
        page_masks = np.split(
            marginals > 0.5, np.cumsum([len(nodes) for nodes in trees])[:-1]
        )
        return [
            _join_selected_text(nodes, mask)
            for nodes, mask in zip(trees, page_masks, strict=True)
        ]


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add a ``text`` column to ``pages`` with the main text extracted from the full ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by
    newlines in document order. A null or empty page, or one without main text, yields an empty string. All rows and
    columns are preserved, except that an existing ``text`` column is overwritten.
    """

    @F.arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        chunks = (
            extractor.main_texts(html[row_slice].to_pylist())
            for row_slice in text_slices(html)
        )
        return pa.array([text for chunk in chunks for text in chunk], pa.string())

    return pages.withColumn("text", main_text(sanitize_text("html")))


def train_extractor(
    labelled_df: DataFrame,
    sample_pages: int = 1000,
    penalty: float = 1.0,
    steps: int = 80,
) -> Extractor:
    """Fit the model on at most ``sample_pages`` rows of ``html`` and ``main_text`` (one expected block per line).

    Rows where either column is null are dropped. Raises ``TrainingError`` if no rows remain.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [parse_html(html) for html in batch["html"].to_pylist()]
            labels = list(map(_label_nodes, trees, batch["main_text"].to_pylist()))
            yield _featurize_trees(trees).append_column(
                "states", pa.array(labels, pa.list_(pa.bool_()))
            )

    valid_df = labelled_df.dropna(subset=["html", "main_text"])
    valid_df = valid_df.select(
        sanitize_text("html").alias("html"),
        sanitize_text("main_text").alias("main_text"),
    )
    sample = bounded_sample(valid_df, F.xxhash64("html"), sample_pages)
    schema = "parents array<int>, features array<array<string>>, states array<boolean>"
    batches = (
        sample.mapInArrow(featurize_batches, schema)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    if not any(map(len, batches)):
        raise TrainingError("there are no labelled pages to learn from")
    vocabulary = pc.unique(batches[0]["features"].flatten().flatten()).sort()
    labels = batches[0]["states"].flatten().cast(pa.int8()).to_numpy()
    return Extractor(
        vocabulary,
        _build_forest(batches[0], vocabulary).fit(
            labels, len(vocabulary), penalty, steps
        ),
    )


def label_by_markup(pages: DataFrame, sample_pages: int = 1000) -> DataFrame:
    """Return ``html`` and ``main_text`` for at most ``sample_pages`` pages, labelled from their semantic markup.

    A page's main text is the content of its only ``article`` element, falling back to its only ``main`` element,
    excluding parts clearly marked as boilerplate. It is null if there is no such element, or if that element contains
    ambiguous markup: guessed labels would only train the model to repeat the heuristic's errors.
    """

    @F.arrow_udf("string")
    def extract_markup_text(html: pa.Array) -> pa.Array:
        return pa.array(
            [_main_text_from_markup(parse_html(page)) for page in html.to_pylist()],
            pa.string(),
        )

    sample = bounded_sample(
        pages.select(sanitize_text("html").alias("html")),
        F.xxhash64("html"),
        sample_pages,
    )
    return sample.withColumn("main_text", extract_markup_text("html"))


def _main_text_from_markup(nodes: list[Node]) -> str | None:
    for tag in ("article", "main"):
        matches = [index for index, node in enumerate(nodes) if node.tag == tag]
        if len(matches) == 1:
            is_content = [False] * len(nodes)
            for index, node in enumerate(nodes[1:], 1):
                is_content[index] = index == matches[0] or (
                    is_content[node.parent] and node.hint != "furniture"
                )
            is_ambiguous = any(
                node.hint in ("vague", "mixed") for node in compress(nodes, is_content)
            )
            return None if is_ambiguous else _join_selected_text(nodes, is_content)
    return None


def _join_selected_text(nodes: list[Node], mask: np.ndarray | list[bool]) -> str:
    return "\n".join(extract_lines(compress(nodes, mask)))


def _label_nodes(nodes: list[Node], main_text: str) -> list[bool]:
    """Flag the nodes that contain a line of ``main_text``. A line may match with or without its inline nodes."""
    target_lines = {" ".join(line.split()) for line in main_text.split("\n")}
    labels = [False] * len(nodes)
    text_indices = [index for index, node in enumerate(nodes) if node.tag == TEXT]
    for _, (*line_indices,) in groupby(text_indices, lambda index: nodes[index].line):
        inline = {
            index for index in line_indices if nodes[nodes[index].parent].tag == INLINE
        }
        boilerplate = {
            index for index in inline if nodes[nodes[index].parent].hint != "vague"
        }
        variants = (
            [index for index in line_indices if index not in excluded]
            for excluded in ((), boilerplate, inline)
        )
        for index in next(
            (
                v
                for v in variants
                if target_lines.intersection(extract_lines(nodes[i] for i in v))
            ),
            (),
        ):
            labels[index] = True
    for index in reversed(range(1, len(nodes))):
        labels[nodes[index].parent] |= labels[index]
    return labels


def _featurize_trees(trees: list[list[Node]]) -> pa.RecordBatch:
    parents = pa.array(
        [[node.parent for node in nodes] for nodes in trees], pa.list_(pa.int32())
    )
    feature_arrays = [
        pa.array([features(nodes)], pa.list_(pa.list_(pa.string()))) for nodes in trees
    ]
    return pa.record_batch(
        {"parents": parents, "features": pa.concat_arrays(feature_arrays)}
    )


def _build_forest(pages: pa.RecordBatch, vocabulary: pa.Array) -> Forest:
    sizes = pc.list_value_length(pages["parents"]).to_numpy()
    parents = pages["parents"].flatten().to_numpy()
    # Each child of the root becomes a separate tree, so that no single label can reject a whole page.
    parents = np.where(
        parents <= 0, -1, parents + np.repeat(np.cumsum(sizes) - sizes, sizes)
    )
    node_features = pages["features"].flatten()
    indices = (
        pc.index_in(node_features.flatten(), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    return Forest(
        parents,
        pc.list_parent_indices(node_features).to_numpy()[indices >= 0],
        indices[indices >= 0],
    )
