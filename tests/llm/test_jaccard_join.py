import re
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from candlemill.errors import InvalidArgumentError
from candlemill.frames import create_local_df
from candlemill.llm import prefix_groups, shingle_counts
from candlemill.llm.components import connected_components
from candlemill.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from candlemill.operators import salting
from tests.llm.samples import make_df, random_text, random_words
from tests.samples import collect_sorted_rows


def shingles(text: str | None, width: int) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    )


def find_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold: Fraction
) -> list[tuple[int, int]]:
    pairs = combinations(shingle_sets, 2)
    return [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]


def reference_components(nodes, edges: list[tuple[int, int]]) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    """Generate near-duplicate clusters by mutating earlier texts, so that many pairs fall near any threshold."""
    rng, texts = Random(1), []
    for length in (6, 12, 25, 40, 60, 150):
        cluster = [random_words(rng, length)]
        for _ in range(35):
            variant = list(rng.choice(cluster))
            position = rng.randrange(length)
            inserted_words = rng.choices(
                ["the", *random_words(rng, 1)], k=rng.randint(0, 2)
            )
            variant[position : position + rng.randint(0, 2)] = inserted_words
            cluster.append(variant)
        texts += map(" ".join, cluster)
    long_text = random_text(rng, 30_000)
    long_word = "x" * 40
    texts += [
        None,
        None,
        "",
        " \n",
        "Hi",
        "hI\t",
        "hi hi",
        "É",
        "é",
        "a\x0bb\xa0c d",
        "a b\xa0c\x0cd",
        "a\0",
        "a",
    ]
    texts += [
        long_text,
        f"{long_text} end",
        long_word,
        f"{long_word}y",
        f"{long_word}z",
        long_word.upper(),
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.fixture
def tiny_blocks(monkeypatch) -> None:
    monkeypatch.setattr(shingle_counts, "BLOCK_SHINGLES", 5000)
    monkeypatch.setattr(prefix_groups, "_SLICE_ROWS", 4)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 3)


def test_similarity_components_match_brute_force(
    spark, corpus, tiny_blocks, as_on_a_cluster
):
    shingle_sets = {doc_id: shingles(text, 3) for doc_id, text in corpus.items()}
    component_ids = reference_components(
        shingle_sets, find_similar_pairs(shingle_sets, Fraction(4, 5))
    )
    actual = collect_sorted_rows(
        similarity_components(make_df(spark, corpus.items()), width=3, threshold=0.8)
    )
    assert actual == [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in sorted(shingle_sets)
    ]
    assert 20 < len(set(component_ids.values())) < len(component_ids) - 50


def test_similar_pairs_match_brute_force(spark, corpus, tiny_blocks):
    shingle_sets = {doc_id: shingles(text, 2) for doc_id, text in corpus.items()}
    pairs_df, membership_df = similar_pairs(
        make_df(spark, corpus.items()), width=2, threshold=0.75
    )
    set_ids = dict(collect_sorted_rows(membership_df, "doc_id", "set_id"))
    expected = {
        (
            *sorted((set_ids[a], set_ids[b])),
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in find_similar_pairs(shingle_sets, Fraction(3, 4))
        if shingle_sets[a] != shingle_sets[b]
    }
    assert sorted(
        (*sorted(row[:2]), row.similarity) for row in pairs_df.collect()
    ) == sorted(expected)
    assert any(similarity == 0.75 for *_, similarity in expected)


def test_large_group_yields_pruned_candidate_pairs_without_duplicates(
    spark, tiny_blocks
):
    # Even and odd sets differ in 128 parity bits, too many for two 100-shingle sets to meet the similarity threshold.
    set_ids = range(-15, 15)
    rows = [(7, set_id, 100, 0, [-(set_id % 2)] * 2 + [0, 0]) for set_id in set_ids] + [
        (8, 99, 100, 0, [0] * 4)
    ]
    members_df = create_local_df(
        spark, rows, "group long, set_id long, size long, own long, parity array<long>"
    )
    candidates_df = prefix_groups.candidates_within_groups(members_df, Fraction(4, 5))
    assert collect_sorted_rows(candidates_df) == [
        (a, b) for a, b in combinations(set_ids, 2) if (a - b) % 2 == 0
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(Random(2), 100)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (9, None),
        (10, None),
        (None, "alone"),
        (11, "other"),
    ]
    docs = make_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "row") == [
        (None, "row"),
        (3, "row"),
        (9, "row"),
        (10, "row"),
        (11, "row"),
    ]


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    assert similarity_components(make_df(spark, [])).isEmpty()
    for options in ({"width": 0}, {"threshold": 0}, {"threshold": 1.1}):
        with pytest.raises(InvalidArgumentError):
            similarity_components(make_df(spark, []), **options)


def test_path_and_star_graphs_each_form_one_component(spark):
    nodes = Random(3).sample(range(60), 60)
    edges = [*pairwise(nodes[:20]), *((nodes[20], leaf) for leaf in nodes[20:])] * 2
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long"), "a", "b"
    )
    assert collect_sorted_rows(components_df) == sorted(
        item
        for item in reference_components(nodes, edges).items()
        if item[0] != item[1]
    )
