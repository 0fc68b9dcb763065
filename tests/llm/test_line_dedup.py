from itertools import combinations
from os.path import commonprefix
from random import Random

from candlemill.frames import create_local_df
from candlemill.llm import suffix_array
from candlemill.llm.lcp_intervals import find_earlier_matches
from candlemill.llm.line_dedup import drop_repeated_lines, find_repeated_runs
from candlemill.llm.shingles import filter_similar_pairs
from tests.llm.samples import make_df, random_words
from tests.samples import collect_sorted_rows

NOTICE = "A notice of 20 chars"


def test_find_earlier_matches_agrees_with_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "LARGE_CLASS", 40)
    rng = Random(0)
    sequences = [rng.choices("aaabbc", k=rng.randint(1, 16)) for _ in range(30)]
    sequences += [
        ["a"] * 14,
        list("ababababab"),
        sequences[3],
        [*sequences[5], "once", *sequences[7]],
        sequences[3],
    ]
    suffixes = {
        (n, i): sequence[i:]
        for n, sequence in enumerate(sequences)
        for i in range(len(sequence))
    }
    symbols = [(*position, suffix[0]) for position, suffix in suffixes.items()]
    matches = find_earlier_matches(
        create_local_df(spark, symbols, "sequence int, position int, symbol string"),
        8,
        8,
    ).collect()

    expected_lengths = {
        position: max(
            (
                len(commonprefix([suffix, suffixes[other]]))
                for other in suffixes
                if other < position
            ),
            default=0,
        )
        for position, suffix in suffixes.items()
    }
    assert sorted((row[:2], row.length) for row in matches) == [
        item for item in expected_lengths.items() if item[1]
    ]
    for row in matches:
        assert (
            row.source < row[:2]
            and suffixes[row.source][: row.length] == suffixes[row[:2]][: row.length]
        )


def test_keeps_first_occurrence_and_drops_short_lines_only_in_repeated_passages(spark):
    long_text = "\n".join(f"line {number}" for number in range(20_000))
    cases = [
        (None, "no id\n}", "no id\n}", 0),
        (
            1,
            f"intro\n{NOTICE}\n}}\nnineteen characters",
            f"intro\n{NOTICE}\n}}\nnineteen characters",
            0,
        ),
        (
            2,
            f"{NOTICE}\n}}\nown\n}}\nmore\nnineteen characters",
            "own\n}\nmore\nnineteen characters",
            2,
        ),
        (3, NOTICE, "", 1),
        *[(4, f"twice\n{NOTICE}", "twice", 1)] * 2,
        (
            5,
            "again and again\nagain and again\nagain and again\nend",
            "again and again\nend",
            2,
        ),
        (6, None, None, 0),
        (7, "", "", 0),
        (8, "\n", "\n", 0),
        (9, f"{long_text}\n{NOTICE}", long_text, 1),
    ]
    docs = make_df(spark, [case[:2] for case in reversed(cases)])
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == [*docs.columns, "lines_removed"]
    expected = [
        (doc_id, text, lines_removed, "sequence")
        for doc_id, _, text, lines_removed in cases
    ]
    assert (
        collect_sorted_rows(deduped_df, "doc_id", "text", "lines_removed", "sequence")
        == expected
    )


def test_drop_repeated_lines_matches_brute_force(spark):
    rng = Random(1)
    common_lines = ["", "}", "a short line", "another one", NOTICE]
    docs = [
        [
            rng.choice([*common_lines, f"own {rng.random()}"])
            for _ in range(rng.randint(1, 8))
        ]
        for _ in range(40)
    ]
    suffixes = {
        (n, start): lines[start:]
        for n, lines in enumerate(docs)
        for start in range(len(lines))
    }
    duplicate_positions = set()
    for (n, start), suffix in suffixes.items():
        matches = [
            commonprefix([suffix, other])
            for position, other in suffixes.items()
            if position < (n, start)
        ]
        if len("\n".join(run := max(matches, key=len, default=[]))) >= 20:
            duplicate_positions |= {(n, start + offset) for offset in range(len(run))}
    expected = [
        "\n".join(
            line for i, line in enumerate(lines) if (n, i) not in duplicate_positions
        )
        for n, lines in enumerate(docs)
    ]
    deduped_df = drop_repeated_lines(make_df(spark, enumerate(map("\n".join, docs))))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_near_duplicate_pairs_match_exact_jaccard(spark):
    rng = Random(2)
    original = random_words(rng, 150)
    variants = [
        [word if rng.random() > 0.01 else "x" for word in original[: 105 + n]]
        for n in range(40)
    ]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(len(words) - 4)}
        for words in variants
    ]
    expected = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    docs = make_df(spark, [*enumerate([*map(" ".join, variants), None, ""])] * 2)
    similar_pairs_df = filter_similar_pairs(
        docs,
        create_local_df(spark, combinations(range(42), 2), "one long, other long"),
        5,
        0.8,
    )
    assert (
        collect_sorted_rows(similar_pairs_df) == expected and 100 < len(expected) < 700
    )


def test_repeated_runs_are_maximal_and_reference_an_earlier_occurrence(spark):
    docs = make_df(spark, [(1, "x\na\nb"), (2, "b\nc"), (3, "a\nb\nc")])
    assert collect_sorted_rows(find_repeated_runs(docs)) == [
        (2, 0, 1, 1, 2),
        (3, 0, 2, 1, 1),
        (3, 1, 2, 2, 0),
    ]


def test_empty_input(spark):
    assert drop_repeated_lines(make_df(spark, [])).isEmpty()
