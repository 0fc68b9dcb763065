"""Pack tokenized documents into fixed-capacity sequences using harmonic bin packing (Lee and Lee, 1985).

A piece of more than 1 / (j + 1) and at most 1 / j of the capacity belongs to size class j, and a sequence of class j
holds exactly j pieces. This needs no sorting or global state, so each task packs its own documents in a single
streaming pass, with one open sequence per size class and no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.errors import InvalidArgumentError
from candlemill.llm.batches import SLICE_BYTES, split_batches
from candlemill.llm.frames import sanitize_text
from candlemill.llm.tokens import ID_TYPE, LazyEncoder

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary,"
    " pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long, row_id: long>>"
)
_ID_BYTES = ID_TYPE.itemsize


class Piece(NamedTuple):
    """A span of ``length`` token ids at position ``start`` in a document of ``doc_tokens`` tokens.

    ``row_id`` distinguishes duplicate rows of the same document.
    """

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes
    row_id: int = 0


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    slack: float = 0.02,
    pad_powers_of_two: bool = True,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    Each row has the sequence's ``ids``, padded to ``capacity``, and the ``pieces`` that make up its ``n_tokens``.

    A document is encoded as its token ids followed by ``end_id``; ids are little-endian unsigned 32-bit integers. Each
    token belongs to exactly one piece. A document is split until the unused space in its last piece's slot is at most
    ``slack`` times the document's length: more slack means fewer splits and more padding. If ``pad_powers_of_two`` is
    false, a sequence whose ``n_tokens`` is a power of two is not padded.

    Null or empty text is encoded as just ``end_id``. Every row is packed under its own ``row_id``, including duplicates
    and rows with a null id. Extra columns are ignored, and empty input produces no sequences. Row and sequence ids are
    unique but not consecutive. Packing depends on row order within each partition, so read from files or sorted
    partitions to keep retries deterministic.
    """
    if capacity < 1 or slack < 0:
        raise InvalidArgumentError(
            "the capacity must be at least 1, and the slack cannot be negative"
        )
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        LazyEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    end_bytes, pad_bytes = (
        np.array(token, ID_TYPE).tobytes() for token in (end_id, pad_id)
    )
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = tokenizer.value.encoder
        row_ids = count(TaskContext.get().partitionId() << 32)
        for batch in split_batches(batches, "text"):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            ):
                yield from split_document(
                    doc_id, ids + end_bytes, capacity, slack, next(row_ids)
                )

    def build_row(sequence_id: int, pieces: list[Piece]) -> dict:
        *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
        padded_length = (
            capacity if pad_powers_of_two or n_tokens.bit_count() > 1 else n_tokens
        )
        ids = b"".join(piece.ids for piece in pieces) + pad_bytes * (
            padded_length - n_tokens
        )
        piece_structs = [
            (p.doc_id, p.start, p.length, p.doc_tokens, pos, p.row_id)
            for p, pos in zip(pieces, offsets)
        ]
        return {
            "sequence_id": sequence_id,
            "n_tokens": n_tokens,
            "ids": ids,
            "pieces": piece_structs,
        }

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = enumerate(
            bin_pack_pieces(iter_pieces(batches), capacity),
            TaskContext.get().partitionId() << 32,
        )
        for chunk in batched(sequences, SLICE_BYTES // (capacity * _ID_BYTES) + 1):
            yield pa.RecordBatch.from_pylist(
                [build_row(*sequence) for sequence in chunk], schema
            )

    texts = docs.select(
        docs["doc_id"].cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id``, position and slice of ``ids``."""
    ids_expr = f"substring(ids, int(offset * {_ID_BYTES} + 1), int(length * {_ID_BYTES})) AS ids"
    pieces = sequences.selectExpr("sequence_id", "ids", "inline(pieces)")
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        ids_expr,
    )


def split_document(
    doc_id: int | None, ids: bytes, capacity: int, slack: float, row_id: int = 0
) -> Iterator[Piece]:
    """Split off the largest full slot (``capacity // j`` tokens) until the remainder fits a slot within ``slack``."""
    total, start = len(ids) // _ID_BYTES, 0
    while remaining := total - start:
        size_class = capacity // remaining
        within_slack = (
            size_class and capacity // size_class - remaining <= slack * total
        )
        length = remaining if within_slack else capacity // (size_class + 1)
        yield Piece(
            doc_id,
            start,
            length,
            total,
            ids[start * _ID_BYTES : (start + length) * _ID_BYTES],
            row_id,
        )
        start += length


def bin_pack_pieces(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Yield a bin of size class j once it holds j pieces, then pack any leftovers using first-fit decreasing."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)
    pending = sorted(
        (piece for group in open_bins.values() for piece in group),
        key=lambda piece: -piece.length,
    )
    while pending:
        remaining_capacity = capacity
        packed = []
        deferred = []
        for piece in pending:
            if piece.length <= remaining_capacity:
                packed.append(piece)
                remaining_capacity -= piece.length
            else:
                deferred.append(piece)
        yield packed
        pending = deferred
