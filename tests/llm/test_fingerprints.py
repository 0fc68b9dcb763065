import math
import re
from collections import Counter
from functools import reduce
from random import Random
from statistics import fmean

import pytest
from xxhash import xxh64_intdigest

from candlemill.errors import InvalidArgumentError
from candlemill.llm.fingerprints import compute_fingerprints, estimate_similarity
from tests.llm.samples import make_df, get_query_plan, random_text
from tests.samples import collect_sorted_rows

# Term frequency vectors for pairs of texts. Cases: only weights differ, only terms differ, both differ, no overlap.
TERM_COUNT_PAIRS = [
    ([1, 9], [9, 1]),
    ([1] * 60 + [0] * 20, [0] * 20 + [1] * 60),
    ([200, 3, 1, 1], [120, 1, 0, 40]),
    ([5, 0], [0, 5]),
]


def text_from_counts(counts: list[int], trial: int) -> str:
    return "".join(f"t{trial}x{term} " * count for term, count in enumerate(counts))


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    rows = [
        (
            1000 * case_index + trial,
            *(text_from_counts(counts, trial) for counts in pair),
        )
        for case_index, pair in enumerate(TERM_COUNT_PAIRS)
        for trial in range(500)
    ]
    docs = make_df(spark, rows, "doc_id long, one string, other string")
    left_df, right_df = (
        compute_fingerprints(docs, name, samples=8).toDF("doc_id", name)
        for name in ("one", "other")
    )
    estimates = collect_sorted_rows(
        left_df.join(right_df, "doc_id").select(
            "doc_id", estimate_similarity("one", "other")
        )
    )
    for case_index, (left_counts, right_counts) in enumerate(TERM_COUNT_PAIRS):
        expected = sum(map(min, left_counts, right_counts)) / sum(
            map(max, left_counts, right_counts)
        )
        assert fmean(
            similarity
            for doc_id, similarity in estimates
            if doc_id // 1000 == case_index
        ) == pytest.approx(expected, abs=0.025)


def reference_samples(text: str, num_samples: int) -> list[tuple[str, int]]:
    """Return the (word, level) selected for each weighted MinHash sample.

    Uses the published consistent weighted sampling formulas with the same random numbers as the Spark operator.
    """

    def spark_hash(*values: int | bytes) -> int:
        parts = (
            value if isinstance(value, bytes) else value.to_bytes(8, "little")
            for value in values
        )
        return reduce(lambda seed, part: xxh64_intdigest(part, seed), parts, 42)

    def bits_to_uniform(bits: int, offset: int, num_bits: int) -> float:
        return ((bits >> offset) % 2**num_bits + 0.5) / 2**num_bits

    def score_word(word: str, weight: int, sample: int) -> tuple[float, str, int]:
        hash1, hash2 = (
            spark_hash(spark_hash(word.encode()) ^ spark_hash(0, sample, part))
            for part in (0, 1)
        )
        r = -math.log(bits_to_uniform(hash1, 36, 28) * bits_to_uniform(hash2, 0, 28))
        c = -math.log(bits_to_uniform(hash1, 0, 18) * bits_to_uniform(hash1, 18, 18))
        b = -math.log(bits_to_uniform(hash2, 0, 28)) / r
        level = math.floor(math.log(weight) / r + b)
        return c / (math.exp(r * (level - b)) * math.exp(r)), word, level

    return [
        min(score_word(*item, sample) for item in Counter(text.split()).items())[1:]
        for sample in range(num_samples)
    ]


def test_sample_collisions_match_reference_implementation(spark):
    rng = Random(1)
    texts = [
        text_from_counts([1, *(rng.choice([0, 1, 1, 2, 7, 90]) for _ in range(12))], 0)
        for _ in range(80)
    ]
    fingerprints = [
        fingerprint
        for _, fingerprint in collect_sorted_rows(
            compute_fingerprints(make_df(spark, enumerate(texts)), samples=8)
        )
    ]
    expected_samples = [reference_samples(text, 8) for text in texts]
    for sample in range(8):
        pairs = {
            (expected[sample], actual[4 * sample : 4 * sample + 4])
            for expected, actual in zip(expected_samples, fingerprints, strict=True)
        }
        assert (
            5
            < len(pairs)
            == len({expected_sample for expected_sample, _ in pairs})
            == len({hex_digits for _, hex_digits in pairs})
        )


def test_handles_edge_case_rows_and_does_not_truncate_text(spark):
    shared_prefix = random_text(Random(0), 5000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "b A a"),
        (4, "b A a"),
        (None, "a\nB  a"),
        (5, "b a"),
    ]
    rows += [
        (6, shared_prefix),
        (7, shared_prefix + " zz" * 100_000),
        (8, "x"),
        (8, "y"),
    ]
    actual = collect_sorted_rows(compute_fingerprints(make_df(spark, rows), samples=8))
    by_id = dict(actual)
    assert len(actual) == len(rows) - 1 and all(
        re.fullmatch("[0-9a-f]{32}", value) for value in by_id.values()
    )
    assert by_id[1] == by_id[2] == by_id[3] != by_id[4] == by_id[None] != by_id[5]
    assert by_id[6] != by_id[7]


def test_handles_empty_input_avoids_python_udfs_and_rejects_zero_samples(spark, capsys):
    assert compute_fingerprints(make_df(spark, []), samples=2).isEmpty()
    plan = get_query_plan(
        compute_fingerprints(
            spark.range(9).selectExpr("id % 3 AS doc_id", "string(id) AS text"),
            samples=2,
        ),
        capsys,
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
    with pytest.raises(InvalidArgumentError):
        compute_fingerprints(make_df(spark, []), samples=0)


def test_supports_composite_keys_with_arbitrary_column_names(spark):
    rows = [
        (1, "old", "a b b"),
        (1, None, "c d"),
        (2, "old", "b a b"),
        (2, "old", "b a b"),
    ]
    docs = make_df(spark, rows, "terms long, keys string, text string")
    result_df = compute_fingerprints(docs, samples=8, ids=["terms", "keys"])
    fingerprints = {
        (row.terms, row["keys"]): row.fingerprint for row in result_df.collect()
    }
    assert (result_df.columns, result_df.count()) == (
        ["terms", "keys", "fingerprint"],
        3,
    )
    assert fingerprints[1, "old"] == fingerprints[2, "old"] != fingerprints[1, None]
