"""Encode full texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from candlemill.llm.batches import from_bytes, raw_bytes

ID_TYPE = np.dtype("<u4")
_WORD_DELIMITERS = " \n.,;:!?"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_MAX_CACHED_WORDS = 250_000
_MAX_CACHED_WORD_LENGTH = 64
# Tokenizer call overhead exceeds the cost of encoding a word, so uncached words are concatenated, this many per text.
_WORDS_PER_TEXT = 32
_TEXT_BATCH_SIZE = 64


class Encoder:
    """Produces the same ids as running the tokenizer on each full text, with no special tokens added or truncation.

    Byte-level tokenizers encode word by word. For those, texts are split at boundaries that no token can span,
    and the ids of common words are cached.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

        vocab = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._by_words = _supports_wordwise_encoding(
            self._tokenizer
        ) and vocab.keys() >= set(ByteLevel.alphabet())
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        self._is_letter = _byte_mask(string.ascii_letters.encode())
        self._ends_word = _byte_mask(_WORD_DELIMITERS.encode())
        added_lead_bytes = b"".join(
            token.content.encode()[:1] for token in added_tokens.values()
        )
        self._starts_word = ~_byte_mask(
            bytes(range(33)) + _UNICODE_SPACE_LEAD_BYTES + added_lead_bytes
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, packed as little-endian unsigned 32-bit integers."""
        if not self._by_words:
            return self._tokenize(texts)
        data, text_offsets = raw_bytes(texts)
        is_boundary = self._before_spaced_words(data)
        is_boundary[1:-1] |= self._is_letter[data[:-1]] & self._ends_word[data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries).dictionary_encode()
        ids, word_offsets = raw_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return from_bytes(
            ids, word_offsets[np.searchsorted(boundaries, text_offsets)]
        ).to_pylist()

    def _before_spaced_words(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over all offsets in ``data``, including the end, marking where a space-prefixed word starts."""
        mask = np.zeros(len(data) + 1, bool)
        mask[:-2] = (data[:-1] == ord(" ")) & self._starts_word[data[1:]]
        return mask

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        words = unique_words.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, words), object, len(words))
        is_cache_miss = np.equal(ids, None)
        ids[is_cache_miss] = self._encode_words(
            unique_words.filter(is_cache_miss)
        ).to_numpy(zero_copy_only=False)
        # Common words tend to appear early, so cache the first ones seen.
        cacheable = np.flatnonzero(
            is_cache_miss
            & (np.diff(raw_bytes(unique_words)[1]) <= _MAX_CACHED_WORD_LENGTH)
        )
        to_cache = cacheable[: _MAX_CACHED_WORDS - len(self._known)]
        self._known.update(zip(words[to_cache], ids[to_cache], strict=True))
        return pa.array(ids, pa.large_binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Tokenize concatenated words, then split the ids back into words using each token's byte length."""
        data, offsets = raw_bytes(words)
        can_concat = self._before_spaced_words(data)[offsets] & (
            np.diff(offsets, append=len(data)) > 1
        )
        can_concat[::_WORDS_PER_TEXT] = False
        ids = np.frombuffer(
            b"".join(self._tokenize(from_bytes(data, offsets[~can_concat]))), ID_TYPE
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return from_bytes(ids, token_offsets * ID_TYPE.itemsize)

    def _tokenize(self, texts: pa.Array) -> list[bytes]:
        return [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for batch in batched(
                texts.cast(pa.large_string()).to_pylist(), _TEXT_BATCH_SIZE
            )
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]


@dataclass
class LazyEncoder:
    """A broadcastable tokenizer file. Each worker builds ``encoder`` once and caches it for the broadcast's lifetime."""

    tokenizer_json: str

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.tokenizer_json)


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE with no added token that could span a word boundary or strip whitespace."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(model, BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            t.lstrip
            or t.rstrip
            or t.single_word
            or set(t.content) & set(_WORD_DELIMITERS)
            for t in added
        )
    )


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
