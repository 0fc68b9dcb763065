from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase

from candlemill.errors import InvalidArgumentError
from candlemill.llm.packing import (
    Piece,
    split_document,
    bin_pack_pieces,
    pack_sequences,
    explode_pieces,
)
from candlemill.llm.tokens import ID_TYPE, Encoder
from tests.llm.samples import make_df, get_query_plan, random_text

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 　.,!?'s1é語\0",
    "  ",
    "\n\n",
    "the",
    "'ll",
    "...",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> Encoder:
    return Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def as_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, ID_TYPE).tolist()


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert list(map(as_ids, encoder.encode(pa.array(texts)))) == expected


def test_tokenizer_with_normalizer_falls_back_to_full_text_encoding(tokenizer_file):
    lowercase_tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = ["Two Words. More", ""]
    lowercase_tokenizer.normalizer = Lowercase()
    encoded = Encoder(lowercase_tokenizer.to_str()).encode(pa.array(texts))
    assert list(map(as_ids, encoded)) == [
        lowercase_tokenizer.encode(text).ids for text in texts
    ]


def test_each_size_class_closes_sequences_at_a_fixed_piece_count():
    lengths = [60, 26, 40, 33, 34, 30, 50, 9]
    sequences = bin_pack_pieces(
        (Piece(0, 0, length, length, b"") for length in lengths), capacity=100
    )
    assert [[piece.length for piece in pieces] for pieces in sequences] == [
        [60],
        [40, 34],
        [26, 33, 30],
        [50, 9],
    ]


@pytest.mark.parametrize(
    ("total", "slack", "lengths"),
    [
        (99, 0.02, [99]),
        (70, 0.02, [50, 20]),
        (70, 1, [70]),
        (237, 0, [100, 100, 33, 4]),
    ],
)
def test_documents_are_split_into_fractions_of_sequence_capacity(total, slack, lengths):
    assert [
        piece.length for piece in split_document(0, bytes(4 * total), 100, slack)
    ] == lengths


def test_packs_every_token_exactly_once_with_little_padding(
    spark, tokenizer, tokenizer_file, capsys
):
    rng = Random(0)
    texts = {
        doc_id: random_text(rng, int(rng.lognormvariate(3, 1))) for doc_id in range(300)
    }
    texts |= {300: None, 301: "", 302: random_text(rng, 10_000), None: "no id"}
    packed_df = pack_sequences(
        make_df(spark, [*texts.items(), (7, texts[7])]),
        tokenizer_file,
        capacity=128,
        pad_id=9,
    )
    sequences = packed_df.collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(row.n_tokens for row in sequences) > 0.97 * 128 * len(sequences)
    for row in sequences:
        end_offsets = [piece.offset + piece.length for piece in row.pieces]
        assert [*(piece.offset for piece in row.pieces), row.n_tokens] == [
            0,
            *end_offsets,
        ]
        assert as_ids(row.ids)[row.n_tokens :] == [9] * (128 - row.n_tokens)

    tokens_by_doc = defaultdict(list)
    for piece in explode_pieces(packed_df).collect():
        tokens_by_doc[piece.doc_id] += [
            (piece.start + i, token, piece.doc_tokens)
            for i, token in enumerate(as_ids(piece.ids))
        ]
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert sorted(tokens_by_doc[doc_id]) == sorted(
            [(*item, len(token_ids)) for item in enumerate(token_ids)]
            * (1 + (doc_id == 7))
        )
    assert "Exchange" not in get_query_plan(explode_pieces(packed_df), capsys)


@pytest.mark.parametrize(
    ("used", "pad_powers_of_two", "stored"),
    [(4, False, 4), (5, False, 16), (4, True, 16)],
)
def test_padding_is_optional_for_power_of_two_lengths(
    spark, tokenizer_file, used, pad_powers_of_two, stored
):
    docs = make_df(spark, [(1, " the" * (used - 1))])
    (sequence,) = pack_sequences(
        docs, tokenizer_file, capacity=16, pad_powers_of_two=pad_powers_of_two
    ).collect()
    assert (sequence.n_tokens, len(as_ids(sequence.ids))) == (used, stored)


def test_empty_input_and_invalid_capacity(spark, tokenizer_file):
    assert pack_sequences(make_df(spark, []), tokenizer_file).isEmpty()
    with pytest.raises(InvalidArgumentError):
        pack_sequences(make_df(spark, []), tokenizer_file, capacity=0)
