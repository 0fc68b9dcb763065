"""Vectorized CRC-32 hashing of the word n-grams in a batch of texts."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.batches import raw_bytes

# Byte translation table: lower-cases ASCII letters, keeps digits and non-ASCII bytes, and maps the rest to a space.
_WORD_BYTES = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower(),
    np.uint8,
)
# Lookup table for advancing the CRC-32 register by one byte, indexed by the register's low byte.
_CRC_TABLE = ~np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) for byte in range(256)], np.uint32
)
# Hashing is vectorized over this many leading bytes of each word; any remainder is hashed one word at a time.
_SHORT_WORD_BYTES = 32


class TokenizedTexts:
    """Non-null texts split into words: runs of ASCII alphanumerics and non-ASCII bytes, with A to Z lower-cased."""

    def __init__(self, texts: pa.Array):
        data, offsets = raw_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), " ", "")
        )
        self._data = _WORD_BYTES[data]
        word_boundaries = np.flatnonzero(np.diff(self._data == ord(" "), prepend=True))
        self._starts = word_boundaries[::2]
        self._stops = word_boundaries[1::2]
        self.counts = np.diff(np.searchsorted(self._starts, offsets))

        lengths = np.minimum(self._stops - self._starts, _SHORT_WORD_BYTES + 1).astype(
            np.uint8
        )
        self._by_length = np.argsort(lengths, kind="stable")
        # In length order, the words from index _longer_than[n] onwards have more than n bytes.
        self._longer_than = np.cumsum(
            np.bincount(lengths, minlength=_SHORT_WORD_BYTES + 1)
        )

    def runs(self, max_n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 1 to ``max_n``, yield the row indices and CRC-32 hashes of the space-joined n-grams."""
        row_indices = np.repeat(np.arange(len(self.counts)), self.counts)
        positions = (
            np.arange(len(row_indices))
            - (np.cumsum(self.counts) - self.counts)[row_indices]
        )
        registers = np.full(len(row_indices), 0xFFFFFFFF, np.uint32)
        for num_preceding in range(max_n):
            registers = self._after_words(registers)
            is_complete = positions >= num_preceding
            yield row_indices[is_complete], ~registers[is_complete]
            registers = _update_crc(np.roll(registers, 1), ord(" "))

    def _after_words(self, registers: np.ndarray) -> np.ndarray:
        """Return each word's CRC register, updated with the bytes of that word."""
        sorted_registers = registers[self._by_length]
        starts = self._starts[self._by_length]
        for offset, first in enumerate(self._longer_than[:_SHORT_WORD_BYTES]):
            sorted_registers[first:] = _update_crc(
                sorted_registers[first:], self._data[offset:][starts[first:]]
            )
        result = np.empty_like(registers)
        result[self._by_length] = sorted_registers
        for word_index in self._by_length[self._longer_than[_SHORT_WORD_BYTES] :]:
            suffix = self._data[
                self._starts[word_index] + _SHORT_WORD_BYTES : self._stops[word_index]
            ]
            result[word_index] = zlib.crc32(suffix, ~result[word_index]) ^ 0xFFFFFFFF
        return result


def _update_crc(registers: np.ndarray, next_bytes: np.ndarray | int) -> np.ndarray:
    return _CRC_TABLE[registers.astype(np.uint8) ^ next_bytes] ^ (registers >> 8)
