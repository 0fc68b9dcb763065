"""A bounded-memory membership filter for any number of terms, with feature hashing into a fixed number of slots.

This is a Bloom filter (Bloom, 1970) of at most 2 ** 27 bits that stores only its nonzero words. It has no false
negatives. The false positive rate is about 1 in 10 ** 10 with a million members, and 1 in 600 with ten million.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.shingles import hash_words

SLOTS = 1 << 18
_ADDRESS_BITS = 27
_PROBES = 8


@dataclass(frozen=True)
class TermFilter:
    """Sparse Bloom filter: nonzero 64-bit ``masks`` at sorted indices ``places``. Terms must not contain whitespace."""

    places: np.ndarray
    masks: np.ndarray

    @classmethod
    def of(cls, terms: DataFrame) -> "TermFilter":
        """Build a filter from all values in the ``term`` column."""

        def compute_addresses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                _, hashes = hash_words(batch["term"])
                for probe in range(_PROBES):
                    yield pa.record_batch(
                        list(_bit_address(hashes, probe)), names=["place", "mask"]
                    )

        bits = terms.select("term").mapInArrow(
            compute_addresses, "place long, mask long"
        )
        word_indices, masks = (
            bits.groupBy("place")
            .agg(F.bit_or("mask"))
            .toArrow()
            .sort_by("place")
            .columns
        )
        # Append an empty sentinel word past all addresses so the binary search always stays in bounds.
        return cls(
            np.append(word_indices.to_numpy(), 1 << _ADDRESS_BITS),
            np.append(masks.to_numpy(), 0),
        )

    def slots(self, terms: pa.Array) -> pa.Array:
        """Return each term's feature index below ``SLOTS``, or null if the term is not in the filter."""
        rows, hashes = (
            hash_words(terms.fill_null(""))
            if len(terms)
            else (np.zeros(0, int), np.zeros(0, "u8"))
        )
        for probe in range(_PROBES):
            word_indices, masks = _bit_address(hashes, probe)
            positions = np.searchsorted(self.places, word_indices)
            is_set = (self.places[positions] == word_indices) & (
                self.masks[positions] & masks != 0
            )
            rows, hashes = rows[is_set], hashes[is_set]
        slots = np.full(len(terms), -1)
        slots[rows] = hashes % SLOTS
        return pa.array(slots, mask=slots < 0)


def _bit_address(hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
    bit_index = ((hashes + probe * (hashes << 32)) >> 64 - _ADDRESS_BITS).view(np.int64)
    return bit_index >> 6, 1 << (bit_index & 63)
