import math

import numpy as np
import pytest

from candlemill.errors import InvalidArgumentError
from candlemill.frames import create_local_df
from candlemill.llm.top_k import SortedLists, promising_tiles, quantize, top_k
from tests.llm.samples import make_df
from tests.samples import collect_sorted_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        candidates = (item for item in vectors.items() if item[0] != query_id)
        ranked = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(2, 3), (24, 200)], ids=["many ties", "many dimensions"]
)
def test_top_k_matches_brute_force(spark, dimensions, spread):
    vectors = dict(
        enumerate(
            np.random.default_rng(0)
            .integers(-spread, spread, (400, dimensions))
            .tolist(),
            -50,
        )
    )
    vectors_df = make_df(spark, vectors.items(), SCHEMA)
    result_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        query_block=16,
        candidate_block=150,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, range(-50, 350, 10), 5
    )


def test_threshold_prunes_most_rows_in_low_dimensions():
    vectors = np.random.default_rng(1).normal(0, 1000, (20_000, 2)).round()
    indices, scores, rows_read = SortedLists(vectors).search(
        vectors[:1], np.array([-1]), 5
    )
    assert (
        indices[0].tolist()
        == np.argsort(-vectors @ vectors[0], kind="stable")[:5].tolist()
    )
    assert (
        scores[0].tolist() == (vectors[indices[0]] @ vectors[0]).tolist()
        and rows_read < 1000
    )


def test_threshold_from_other_blocks_terminates_scan_early():
    vectors = np.random.default_rng(2).integers(-9, 9, (5000, 8)).astype(float)
    sorted_lists = SortedLists(vectors)
    search_args = (vectors[:1], np.array([-1]), 5)
    assert (
        sorted_lists.search(*search_args, thresholds=np.array([1000]))[2]
        <= 8
        < 1000
        < sorted_lists.search(*search_args)[2]
    )


def test_low_norm_tiles_are_pruned_before_the_shuffle(spark, monkeypatch):
    rng, shuffled_dfs = np.random.default_rng(3), []
    skewed_vectors = rng.normal(size=(3000, 16)) * rng.lognormal(3, 1.5, (3000, 1))
    vectors = dict(enumerate(skewed_vectors.astype(int).tolist()))

    def spy_promising_tiles(*args):
        shuffled_dfs.append(promising_tiles(*args))
        return shuffled_dfs[-1]

    monkeypatch.setattr("candlemill.llm.top_k.promising_tiles", spy_promising_tiles)
    vectors_df = make_df(spark, vectors.items(), SCHEMA)
    result_df = top_k(
        vectors_df.filter("vec_id % 50 = 0"),
        vectors_df,
        query_block=20,
        candidate_block=40,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, range(0, 3000, 50), 5
    )
    # Without pruning, 3 query blocks and 75 candidate blocks would produce 225 tiles.
    tile_counts = [
        stage_df.select("across", "block").distinct().count()
        for stage_df in shuffled_dfs
    ]
    assert tile_counts[0] == 3 and 0 < tile_counts[1] < 20 and tile_counts[2] == 0


def test_edge_case_vectors_empty_input_and_invalid_k(spark):
    valid_vectors = {1: [2**30 + 1, 1], 2: [2**30 + 3], 3: [], 4: [-1, 5, 7]}
    vectors_df = make_df(
        spark,
        [
            *valid_vectors.items(),
            (4, [9]),
            (2, valid_vectors[2]),
            (5, None),
            (6, [1, None]),
            (None, [1]),
        ],
        SCHEMA,
    )
    assert collect_sorted_rows(top_k(vectors_df, vectors_df)) == brute_force_top_k(
        valid_vectors, valid_vectors, 5
    )
    overflow_df = make_df(spark, [(1, [2**62])], SCHEMA)
    assert collect_sorted_rows(top_k(overflow_df, overflow_df, skip_own_id=False)) == [
        (1, 1, 1, 2**63 - 1)
    ]
    assert (
        top_k(overflow_df, overflow_df.limit(0)).isEmpty()
        and top_k(overflow_df.limit(0), overflow_df).isEmpty()
    )
    with pytest.raises(InvalidArgumentError):
        top_k(vectors_df, vectors_df, k=0)


def test_quantize_rounds_down_and_rejects_non_finite_values(spark):
    vectors = [[0.5, -0.001, 0.0039], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings_df = create_local_df(
        spark, enumerate(vectors), "place int, embedding array<float>"
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            embeddings_df.select("place", quantize("embedding"))
        )
    ] == [[128, -1, 0], [], *[None] * 4]
