import math
import re
from collections import defaultdict
from random import Random

import pytest

from candlemill.errors import InvalidArgumentError
from candlemill.frames import create_local_df
from candlemill.llm.mixing import mix_sources, explode_copies
from candlemill.llm.queries import standard_mix
from tests.llm.samples import make_df, get_query_plan
from tests.samples import collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"


def make_source_texts(
    rng: Random, source: str | None, total_words: int
) -> list[tuple[str, str | None]]:
    """Generate ``(text, source)`` rows with heavily skewed word counts that sum to ``total_words``."""
    sizes = []
    while remaining := total_words - sum(sizes):
        sizes.append(min(remaining, math.ceil(rng.lognormvariate(3, 1.2))))
    return [("w\t" * size, source) for size in sizes]


def test_exponentially_tilted_rates_reach_source_targets(spark, capsys):
    rng = Random(0)
    source_sizes = {"B": 1000, "a": 20_000, "b": 16_000, None: 3000}
    texts = [
        row
        for source, total_words in source_sizes.items()
        for row in make_source_texts(rng, source, total_words)
    ]
    texts += [(None, "a"), (" ", "B")]
    mixed_df = standard_mix(
        make_df(spark, [(n, *row) for n, row in enumerate(texts)], SCHEMA)
    )
    rows_by_source = defaultdict(list)
    for row in mixed_df.collect():
        rows_by_source[row.source].append(row)

    # The two small sources are capped at twice their size. The others split the rest of the 60,000-word budget 2:1,
    # which upsamples "a" without reaching its cap.
    targets = {"B": 2000, "a": 52_000 * 2 / 3, "b": 52_000 / 3, None: 6000}
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {source_sizes[source]}
        assert rows[0].target == pytest.approx(targets[source])
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            targets[source], rel=1e-5
        )
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            targets[source], rel=0.002
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        tilts = [
            math.log(row.rate) / row.size for row in rows if row.size and row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(
            row.copies == 1 and row.draw == "draw" for row in rows if not row.size
        )
    assert not re.search("Python|Arrow|Exchange hash", get_query_plan(mixed_df, capsys))


def test_downsampling_is_order_independent_and_excludes_unweighted_sources(spark):
    texts = make_source_texts(Random(1), "kept", 4000) + [
        ("one two", "unweighted"),
        ("", "blank"),
    ]
    rows = [(n, *row) for n, row in enumerate(texts)] + [(None, "no id", "kept")] * 2
    weights = create_local_df(
        spark,
        [("kept", 1.0), ("blank", 3.0), ("absent", 9.0)],
        "source string, weight double",
    )
    result, reversed_result = (
        collect_sorted_rows(
            mix_sources(make_df(spark, input_rows, SCHEMA), weights, volume=0.25),
            "source",
            "doc_id",
            "size",
            "copies",
        )
        for input_rows in (rows, rows[::-1])
    )
    assert result == reversed_result and len(result) == len(rows)
    assert sum(size * copies for *_, size, copies in result) == pytest.approx(
        0.25 * 4006, rel=0.01
    )
    assert [(source, copies) for source, *_, copies in result if source != "kept"] == [
        ("blank", 1),
        ("unweighted", 0),
    ]


def test_rates_match_bisection_when_one_document_dominates_its_source(spark):
    sizes_by_source = {"grown": [5000, *range(1, 30)], "shrunk": [9000, *range(1, 30)]}
    texts = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    weights = create_local_df(
        spark, [("grown", 3.0), ("shrunk", 2.0)], "source string, weight double"
    )
    mixed_rows = mix_sources(
        make_df(spark, [(n, *row) for n, row in enumerate(texts)], SCHEMA), weights
    ).collect()
    for source, fraction in [("grown", 0.6), ("shrunk", 0.4)]:
        target = fraction * sum(map(sum, sizes_by_source.values()))
        low = -0.01
        high = 0.01
        for _ in range(60):
            tilt = (low + high) / 2
            rates = {
                size: min(2, math.exp(tilt * size)) for size in sizes_by_source[source]
            }
            low, high = (
                (tilt, high)
                if sum(size * rate for size, rate in rates.items()) < target
                else (low, tilt)
            )
        rows = [row for row in mixed_rows if row.source == source]
        assert {row.size: row.rate for row in rows} == pytest.approx(rates, rel=1e-5)
        assert (
            abs(sum(row.copies * row.size for row in rows) - target)
            <= max(sizes_by_source[source]) / 2
        )


def test_explode_copies_emits_one_row_per_copy(spark):
    mixed_df = make_df(
        spark,
        [(1, "a", 0), (2, None, 1), (3, "c", 3)],
        "doc_id long, text string, copies long",
    )
    exploded_df = explode_copies(mixed_df)
    assert exploded_df.columns == mixed_df.columns and collect_sorted_rows(
        exploded_df, "doc_id"
    ) == [(2,), (3,), (3,), (3,)]


def test_empty_input_and_invalid_max_repeats(spark):
    assert standard_mix(make_df(spark, [], SCHEMA)).isEmpty()
    with pytest.raises(InvalidArgumentError):
        mix_sources(
            make_df(spark, [], SCHEMA),
            create_local_df(spark, [], "source string, weight double"),
            max_repeats=0,
        )
