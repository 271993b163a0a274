"""Vectorised tokenisation of text batches into flat arrays, avoiding per-word Python loops."""

from collections.abc import Sequence

import numpy as np

SEPARATOR, IDEOGRAPH, DIGIT, LOWER, UPPER = range(5)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i if in is it its not of on or
    she that the their they this to was we were which will with you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im
    ist mit nach nicht sich sie sind und von war wie wir wird zu
    à au avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas pour que qui
    se son sont sur un une vous
    al como con del el es las lo los más no o para pero por su sus una y
    """.split())

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def _classify_char(char: str) -> int:
    if not char.isalnum():
        return SEPARATOR
    if 0x3040 <= ord(char) <= 0x9FFF:
        return IDEOGRAPH
    return DIGIT if char.isdigit() else UPPER if char.isupper() else LOWER


# Both lookup tables cover the Basic Multilingual Plane. Higher code points, such as emoji, are
# clipped to the last entry.
_CHAR_CLASSES = np.array([_classify_char(chr(code)) for code in range(2**16)], np.uint8)
_LOWERCASE_TABLE = np.array(
    [ord(chr(code).lower()[0]) for code in range(2**16)], np.uint16
)


def combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    """Combine ``parts`` element-wise into well-mixed 64-bit hashes. The first must be an array."""
    hashes = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        hashes += np.asarray(part).astype(np.uint64, copy=False)
        hashes += np.uint64(_HASH_BASE)
        hashes ^= hashes >> np.uint64(32)
        hashes *= _HASH_MIX_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


class TokenizedTexts:
    """Texts split into alphanumeric tokens, hashed case-insensitively. Each ideograph is a token.

    The texts are concatenated into one buffer, each preceded by a newline. ``starts`` and ``ends``
    are code point offsets into that buffer, ``rows`` holds each token's text index, and ``counts``
    holds the number of tokens per text.
    """

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.kinds = _CHAR_CLASSES.take(self.codes, mode="clip")
        is_token_char = self.kinds > SEPARATOR
        is_joinable = self.kinds > IDEOGRAPH
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        self.starts = np.flatnonzero(is_boundary & is_token_char[1:]) + 1
        self.ends = np.flatnonzero(is_boundary & is_token_char[:-1]) + 1

        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

        self._powers = np.full(len(self.codes), _HASH_BASE, np.uint64).cumprod()
        self._sums = (
            _LOWERCASE_TABLE.take(self.codes, mode="clip") * self._powers
        ).cumsum()
        self.hashes = self.hash_between(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def hash_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return position-independent polynomial hashes of the given substrings."""
        aligned_hashes = (self._sums[ends - 1] - self._sums[starts - 1]) * self._powers[
            -starts
        ]
        return combine_hashes(
            aligned_hashes * np.uint64(pow(_HASH_BASE, -len(self.codes), 2**64))
        )

    def gap_ends(self) -> np.ndarray:
        """Return where each token's trailing separators end: at the next token or end of text."""
        next_starts = np.append(self.starts, len(self.codes))[1:]
        return np.minimum(next_starts, self.text_starts[self.rows + 1] - 1)

    def shifted(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` tokens ahead in the same text, or zero if out of range."""
        return np.roll(values, -offset) * self.has_neighbour(offset)

    def has_neighbour(self, offset: int) -> np.ndarray:
        """Return a mask of the tokens that have a token ``offset`` ahead in the same text."""
        indices = np.arange(offset, len(self) + offset)
        return (
            indices >= self.bounds[self.rows]
            if offset < 0
            else indices < self.bounds[self.rows + 1]
        )

    def ngrams(self, max_n: int) -> list[np.ndarray]:
        """Hash the n-gram starting at each token for n up to ``max_n``, truncated at text ends."""
        ngram_hashes = [self.hashes]
        has_next = self.has_neighbour(1)
        while len(ngram_hashes) < max_n:
            ngram_hashes.append(
                np.roll(ngram_hashes[-1], -1) * has_next * _HASH_MIX_MULTIPLIER
                + self.hashes
            )
        return ngram_hashes

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split a flat array of per-token values into one array per text."""
        return [
            values[start:end] for start, end in zip(self.bounds[:-1], self.bounds[1:])
        ]

    def span(self, first: int, last: int) -> tuple[int, int]:
        """Return the start and exclusive end of tokens ``first`` to ``last`` within their text."""
        text_start = self.text_starts[self.rows[first]]
        return int(self.starts[first] - text_start), int(self.ends[last] - text_start)
