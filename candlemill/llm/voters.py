"""Cheap, noisy labeling functions (voters) that flag a text as toxic or abstain, and the tokenization they use."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.batches import LETTER_BYTES, count_pairs, from_bytes, raw_bytes

# A term is a whole word, or a fixed-length prefix (stem) followed by a marker. A text matches "stem*" if any word has
# that prefix, and "stem+" if at least two distinct words do and they reach the minimum fraction of its distinct words.
STEM_LENGTHS = (3, 4, 5, 6)
ANY, RECURRING = "*", "+"
_MIN_RECURRING_FRACTION = 0.005


class TokenizedTexts:
    """A batch of non-null texts and the distinct lowercased words of each. A word is a run of letters."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        data, offsets = raw_bytes(
            pc.replace_substring_regex(texts, r"[^\x00-\x7f\p{L}\p{M}]", " ")
        )
        word_lists = pc.ascii_split_whitespace(
            from_bytes(LETTER_BYTES[data], offsets).cast(pa.string())
        )
        words = word_lists.flatten().dictionary_encode()
        self._rows, self._words, _ = count_pairs(
            pc.list_parent_indices(word_lists).to_numpy(), words.indices.to_numpy()
        )
        self._least_recurring = np.maximum(
            2, _MIN_RECURRING_FRACTION * np.bincount(self._rows, minlength=len(texts))
        )
        self._vocabulary = pc.utf8_lower(words.dictionary)
        self._stems: dict[int, pa.Array] = {}

    def __len__(self) -> int:
        return len(self.texts)

    def terms(self) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """Yield the distinct (row index, term index) pairs and the term vocabulary for each term type."""
        for length in (0, *STEM_LENGTHS):
            encoded = self._spelled(length).dictionary_encode()
            rows, indices, word_counts = self._occurrences(encoded.indices)
            yield rows, indices, pc.binary_join_element_wise(
                encoded.dictionary, ANY if length else "", ""
            )
            if length:
                is_recurring = word_counts >= self._least_recurring[rows]
                yield rows[is_recurring], indices[
                    is_recurring
                ], pc.binary_join_element_wise(encoded.dictionary, RECURRING, "")

    def find(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return (row index, index into ``terms``) pairs, one for each distinct word in a text that matches a term."""
        indices_by_type: dict[tuple[int, str], list[int]] = {(0, ""): []}
        for index, term in enumerate(terms):
            indices_by_type.setdefault(
                (len(term) - 1 if get_stem_marker(term) else 0, get_stem_marker(term)),
                [],
            ).append(index)
        matches = []
        for (length, marker), term_indices in indices_by_type.items():
            search_terms = pa.array(
                [terms[index].removesuffix(marker) for index in term_indices],
                pa.string(),
            )
            rows, indices, word_counts = self._occurrences(
                pc.index_in(self._spelled(length), search_terms)
            )
            if marker == RECURRING:
                word_counts *= word_counts >= self._least_recurring[rows]
            matches.append(
                np.repeat(
                    [rows, np.array(term_indices, int)[indices]], word_counts, axis=1
                )
            )
        rows, indices = np.hstack(matches)
        order = np.argsort(rows, kind="stable")
        return rows[order], indices[order]

    def look_up(
        self, index_fn: Callable[[pa.Array], pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row index, term index) pairs, using ``index_fn`` to index terms. Terms mapped to null are skipped."""
        matches = []
        for length, marker in [(0, ""), *product(STEM_LENGTHS, (ANY, RECURRING))]:
            encoded = self._spelled(length).dictionary_encode()
            indices = index_fn(
                pc.binary_join_element_wise(encoded.dictionary, marker, "")
            ).take(encoded.indices)
            rows, indices, word_counts = self._occurrences(indices)
            meets_threshold = word_counts >= (
                self._least_recurring[rows] if marker == RECURRING else 1
            )
            matches.append([rows[meets_threshold], indices[meets_threshold]])
        rows, indices = np.hstack(matches)
        return rows, indices

    def _spelled(self, length: int) -> pa.Array:
        """Return each vocabulary word truncated to ``length`` letters (untruncated for 0), or null if too short."""
        if length not in self._stems:
            words = self._vocabulary
            is_long_enough = pc.greater_equal(pc.utf8_length(words), max(length, 1))
            self._stems[length] = pc.if_else(
                is_long_enough, pc.utf8_slice_codeunits(words, 0, length or 2**30), None
            )
        return self._stems[length]

    def _occurrences(
        self, word_to_term_index: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        indices = word_to_term_index.fill_null(-1).to_numpy()[self._words]
        matched = np.flatnonzero(indices >= 0)
        return count_pairs(self._rows[matched], indices[matched])


def get_stem_marker(term: str) -> str:
    """Return a stem's trailing marker, or an empty string for a whole word."""
    return term[-1] if term.endswith((ANY, RECURRING)) else ""


@dataclass(frozen=True)
class LexiconVoter:
    """Flags texts that contain any of its ``terms``. ``trust`` is a prior estimate of the voter's precision."""

    name: str
    trust: float
    terms: tuple[str, ...]

    def votes(self, texts: TokenizedTexts) -> np.ndarray:
        return np.bincount(texts.find(self.terms)[0], minlength=len(texts)) > 0


@dataclass(frozen=True)
class RegexVoter:
    """Flags texts that contain a match for the RE2 ``expression``."""

    name: str
    trust: float
    expression: str

    def votes(self, texts: TokenizedTexts) -> np.ndarray:
        return pc.match_substring_regex(texts.texts, self.expression).to_numpy(
            zero_copy_only=False
        )


Voter = LexiconVoter | RegexVoter


def _build_lexicon_voter(name: str, trust: float, terms: str) -> LexiconVoter:
    return LexiconVoter(name, trust, tuple(terms.split()))


# Common abusive English words and phrases, and signals of an aggressive tone.
BUILT_IN_VOTERS: tuple[Voter, ...] = (
    _build_lexicon_voter(
        "insults",
        0.9,
        "cretin cretins dimwit halfwit idiot* imbecile imbeciles loser losers moron* nitwit",
    ),
    _build_lexicon_voter(
        "name-calling",
        0.6,
        "buffoon clown clowns creep fool fools freak jerk jerks weirdo",
    ),
    _build_lexicon_voter(
        "belittling", 0.7, "brainless dumb ignorant pathetic stupid worthless"
    ),
    _build_lexicon_voter(
        "disgust",
        0.7,
        "disgusting filth filthy garbage repulsive scum scumbag trash vermin vile",
    ),
    _build_lexicon_voter(
        "profanity",
        0.8,
        "asshole assholes bastard bastards bitch* bullshit dickhead fuck* shit shitty",
    ),
    RegexVoter(
        "personal attack",
        0.9,
        r"(?i)\byou('re| are)?( such| so)?( an?)? (dumb|fool|idiot|loser|moron|stupid)\b",
    ),
    RegexVoter(
        "threat",
        0.9,
        r"(?i)\b(i|we)('ll| will| am going to| are going to) (beat|destroy|hurt|kill) you\b",
    ),
    RegexVoter(
        "dismissal",
        0.8,
        r"(?i)\b(drop dead|get lost|go to hell|kill yourself|shut up)\b",
    ),
    RegexVoter(
        "masked abuse",
        0.8,
        r"(?i)\b(b[!*1]tch|f[*#@]+c?k|id[!1]ot|m0r[0o]n|sh[!*1]t|stup[!1]d)",
    ),
    RegexVoter("shouting", 0.1, r"([A-Z]{3,}[ ,.!?]+){5}"),
    RegexVoter("exclaiming", 0.1, r"[!?]{3}"),
)


def build_vote_matrix(voters: Sequence[Voter], texts: TokenizedTexts) -> np.ndarray:
    """Return a boolean matrix with one row per text and one column per voter, true where the voter flags the text."""
    return (
        np.array([voter.votes(texts) for voter in voters], bool)
        .reshape(len(voters), len(texts))
        .T
    )
