"""Build the graph of candidate PII tokens for a batch of texts.

Candidate tokens are numbers, capitalised words and parts of compounds such as addresses. They also
include lower-case words that repeat a known name, or a word from the local part of a personal
email address, in the same text.
"""

import numpy as np

from tenderflow.llm.personal_patterns import (
    BASE_KINDS,
    EMAIL,
    LOOKALIKE,
    NAME,
    find_pattern_spans,
)
from tenderflow.llm.skip_chain import TokenGraph
from tenderflow.llm.words import (
    DIGIT,
    STOP_WORDS,
    UPPER,
    TokenizedTexts,
    combine_hashes,
)

LABELS = ("other", *BASE_KINDS, NAME)
FEATURE_BUCKETS = 2**16

# Titles and phrases that introduce a name, in English, German, French and Spanish.
_TITLES = (
    "mr mrs ms dr prof herr herrn frau monsieur madame mme señor señora sra".split()
)
_INTRODUCTIONS = ["name is", "name ist", "ich heiße", "m'appelle", "me llamo"]
_TITLE_HASHES = TokenizedTexts(_TITLES).hashes
_INTRODUCTION_HASHES = combine_hashes(
    *TokenizedTexts(_INTRODUCTIONS).hashes.reshape(-1, 2).T
)
_NON_NAME_HASHES = TokenizedTexts([*STOP_WORDS, *_TITLES]).hashes
# Role-based email accounts, which do not imply that the same word elsewhere is a name.
_ROLE_ACCOUNTS = """abuse admin billing contact hello help info mail marketing news office reply sales
    security service support team user"""
_ROLE_HASHES = TokenizedTexts([_ROLE_ACCOUNTS]).hashes

_MAX_NAME_WORDS = 3
_MIN_NAME_LENGTH = 3

# Prior log potentials relative to "other", in the order: email, ip, card, phone, name.
_FORM_PRIORS = {
    "lookalike": (-8, -8, -8, -8, -20),
    "number": (-4, -2.5, -2.5, -2.5, -20),
    "opens_sentence": (-6, -20, -20, -20, -2.5),
    "capitalised": (-6, -20, -20, -20, -1),
    "part_of_compound": (-4, -20, -20, -20, -20),
}


class Mentions:
    """Candidate tokens (indexes ``at`` into ``words``) with their known ``labels`` and ``graph``.

    The graph has three edge types: tokens joined by punctuation, space-separated tokens of the same
    type, and skip edges (``skips``) between distant mentions of the same entity.
    """

    def __init__(self, texts: list[str]):
        self.words = words = TokenizedTexts(texts)
        self.matches = [list(find_pattern_spans(text)) for text in texts]
        word_labels, is_lookalike = self._matched_words()

        self._marks = words.codes[words.ends]
        self._gaps = (words.gap_ends() - words.ends) * words.has_neighbour(1)
        is_joined = (self._gaps == 1) & _is_any_char(self._marks, "._%+-@")
        is_number, is_capital = (
            words.kinds[words.starts] == kind for kind in (DIGIT, UPPER)
        )
        is_capital[is_capital] = ~np.isin(words.hashes[is_capital], _NON_NAME_HASHES)
        word_labels[
            self._introduced_names(is_capital & (word_labels == 0), is_joined)
        ] = LABELS.index(NAME)
        is_repeat = self._repeated_names(word_labels, is_joined) & ~is_number
        in_compound = is_joined | np.roll(is_joined, 1)
        is_token = is_number | is_capital | in_compound | is_repeat | (word_labels > 0)
        self.at = word_idx = np.flatnonzero(is_token)

        self.labels = word_labels[word_idx]
        self._is_number = is_number[word_idx]
        self._is_capital = is_capital[word_idx]
        self._is_repeat = is_repeat[word_idx]
        self._previous = words.shifted(words.hashes, -1)[word_idx]
        has_punct_edge, has_space_edge = self._chains(is_joined[word_idx[:-1]])
        self.is_chained = has_punct_edge | has_space_edge
        continues_compound = has_punct_edge | (has_space_edge & self._is_number[1:])
        self._compounds = np.cumsum(np.append(0, ~continues_compound))[: len(word_idx)]
        self.skips = self._skip_edges()

        forms = self._forms(is_lookalike[word_idx] & (self.labels == 0))
        prior = np.array([(0, *row) for row in _FORM_PRIORS.values()]).T.take(
            forms, axis=1
        )
        chain_edges = (
            np.flatnonzero(mask) + np.array([[0], [1]])
            for mask in (has_punct_edge, has_space_edge)
        )
        self.graph = TokenGraph(
            self._features(forms, is_joined[word_idx]),
            prior,
            (*chain_edges, self.skips),
        )

    def _matched_words(self) -> tuple[np.ndarray, np.ndarray]:
        words = self.words
        labels = np.zeros(len(words), np.intp)
        is_lookalike = np.zeros(len(words), bool)
        for offset, matches in zip(words.text_starts, self.matches):
            for kind, start, end in matches:
                first_word = np.searchsorted(words.ends, offset + start, "right")
                overlapping = slice(
                    first_word, np.searchsorted(words.starts, offset + end)
                )
                if kind == LOOKALIKE:
                    is_lookalike[overlapping] = True
                else:
                    labels[overlapping] = LABELS.index(kind)
        return labels, is_lookalike

    def _leads_on(
        self, word_idx: np.ndarray, separator: str, max_gap: int
    ) -> np.ndarray:
        """Return whether each word is followed by ``separator`` and a word within ``max_gap``."""
        gaps = self._gaps[word_idx]
        return (
            (self._marks[word_idx] == ord(separator)) & (gaps > 0) & (gaps <= max_gap)
        )

    def _chains(self, is_joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of punctuation edges and space edges between consecutive tokens."""
        is_adjacent = np.diff(self.at) == 1
        left_idx = self.at[:-1]
        both_numbers = self._is_number[:-1] & self._is_number[1:]
        both_capitals = self._is_capital[:-1] & self._is_capital[1:]
        both_repeats = self._is_repeat[:-1] & self._is_repeat[1:]
        has_punct_edge = is_joined | (both_numbers & self._leads_on(left_idx, ")", 2))
        has_space_edge = both_numbers & self._leads_on(left_idx, " ", 2)
        has_space_edge |= (both_capitals | both_repeats) & self._leads_on(
            left_idx, " ", 1
        )
        return is_adjacent & has_punct_edge, is_adjacent & has_space_edge

    def _introduced_names(
        self, is_candidate: np.ndarray, is_joined: np.ndarray
    ) -> np.ndarray:
        """Return indexes of candidate words that form a name after a title or introduction."""
        words = self.words
        word_idx = np.flatnonzero(is_candidate)
        prev_hashes = words.shifted(words.hashes, -1)[word_idx]
        bigram_hashes = combine_hashes(
            words.hashes.take(word_idx - 2, mode="wrap"), prev_hashes
        )
        follows_cue = np.isin(prev_hashes, _TITLE_HASHES) | np.isin(
            bigram_hashes, _INTRODUCTION_HASHES
        )
        is_name = follows_cue & (
            self._leads_on(word_idx - 1, " ", 1) | self._leads_on(word_idx - 1, ".", 2)
        )
        continues_name = (np.diff(word_idx) == 1) & (
            is_joined[word_idx[:-1]] | self._leads_on(word_idx[:-1], " ", 1)
        )
        for _ in range(_MAX_NAME_WORDS - 1):
            is_name[1:] |= is_name[:-1] & continues_name
        return word_idx[is_name]

    def _repeated_names(self, labels: np.ndarray, is_joined: np.ndarray) -> np.ndarray:
        """Flag unlabelled words that also occur in a known name or email local part in their text."""
        words = self.words
        compound_ids = np.cumsum(~np.roll(is_joined, 1))
        local_part_ends = np.full(len(words) + 1, -1)
        before_at_sign = np.flatnonzero(self._marks == ord("@"))
        local_part_ends[compound_ids[before_at_sign]] = before_at_sign
        email_idx = np.flatnonzero(labels == LABELS.index(EMAIL))
        email_idx = email_idx[email_idx <= local_part_ends[compound_ids[email_idx]]]
        email_idx = email_idx[
            ~np.isin(words.hashes[email_idx], np.append(_NON_NAME_HASHES, _ROLE_HASHES))
        ]

        name_idx = np.append(email_idx, np.flatnonzero(labels == LABELS.index(NAME)))
        name_idx = name_idx[
            words.ends[name_idx] - words.starts[name_idx] >= _MIN_NAME_LENGTH
        ]
        keys = combine_hashes(words.hashes, words.rows)
        known_keys = np.sort(keys[name_idx])
        is_known = np.searchsorted(known_keys, keys) < np.searchsorted(
            known_keys, keys, "right"
        )
        return is_known & (labels == 0)

    def _skip_edges(self) -> np.ndarray:
        """Link each distinctive token to a labelled mention of it anywhere in the same text.

        Names and words in email local parts match case-insensitively; numbers match on their last
        four digits. The first labelled mention for each label is a hub for the other mentions.
        These are not linked to each other, so they cannot outweigh the hub however many there are.
        If no mention is labelled, all mentions are linked in a chain to propagate agreement.
        """
        words, is_number = self.words, self._is_number
        ends = words.ends[self.at]
        lengths = ends - words.starts[self.at]
        local_part_ends = np.full(len(ends), -1)
        before_at_sign = np.flatnonzero(self._marks[self.at] == ord("@"))
        local_part_ends[self._compounds[before_at_sign]] = before_at_sign
        is_name = self._is_capital | (
            np.arange(len(ends)) <= local_part_ends[self._compounds]
        )
        is_name = (is_name | self._is_repeat) & (lengths >= _MIN_NAME_LENGTH)
        tokens = np.flatnonzero(np.where(is_number, lengths >= 4, is_name))

        match_hashes = words.hash_between(
            (ends - np.where(is_number, 4, lengths))[tokens], ends[tokens]
        )
        keys = combine_hashes(match_hashes, words.rows[self.at[tokens]])
        order = np.argsort(keys, kind="stable")
        tokens = tokens[order]
        entity_ids = np.unique(keys[order], return_inverse=True)[1]
        sentinel = len(self.at)
        first_mentions = np.full((len(LABELS), len(tokens)), sentinel)
        np.minimum.at(first_mentions, (self.labels[tokens], entity_ids), tokens)
        hubs = first_mentions[1:, entity_ids]

        # Link each pair of hubs only once, from the later one.
        label_idx, position = np.nonzero(
            hubs < np.where((hubs == tokens).any(axis=0), tokens, sentinel)
        )
        hub_edges = np.stack([hubs[label_idx, position], tokens[position]])
        in_chain = (np.diff(entity_ids) == 0) & (hubs[:, 1:] == sentinel).all(axis=0)
        return np.hstack([hub_edges, np.stack([tokens[:-1], tokens[1:]])[:, in_chain]])

    def _forms(self, is_lookalike: np.ndarray) -> np.ndarray:
        """Return each token's row index in ``_FORM_PRIORS``.

        Repeats of a known name get the same form regardless of case or position.
        """
        starts_sentence = (self._previous == 0) | _is_any_char(
            self._marks[self.at - 1], ".!?\n"
        )
        starts_sentence &= ~self._is_repeat
        is_name_like = self._is_capital | self._is_repeat
        conditions = [
            is_lookalike,
            self._is_number,
            is_name_like & starts_sentence,
            is_name_like,
        ]
        return np.select(conditions, range(len(conditions)), len(conditions))

    def _features(self, forms: np.ndarray, is_joined: np.ndarray) -> np.ndarray:
        """Return the hashed feature indexes of each token.

        A token's shape is crossed with that of its compound; otherwise 12.50 would look like an IP.
        """
        words = self.words
        word_idx = self.at
        compound_ids = self._compounds

        def sum_by_compound(values: np.ndarray | None) -> np.ndarray:
            return np.bincount(compound_ids, values)[compound_ids]

        n_digits = (words.ends[word_idx] - words.starts[word_idx]) * self._is_number
        compound_shape = combine_hashes(
            sum_by_compound(None), sum_by_compound(self._marks[word_idx] * is_joined)
        )
        templates = [
            (compound_shape, n_digits),
            (compound_shape, sum_by_compound(n_digits)),
            (compound_shape, words.hashes[word_idx]),
            (n_digits, self._previous),
            (n_digits, words.shifted(words.hashes, 1)[word_idx]),
        ]
        hashes = np.stack(
            [combine_hashes(forms, i, *parts) for i, parts in enumerate(templates)]
        )
        return (hashes % np.uint64(FEATURE_BUCKETS)).astype(np.intp)


def _is_any_char(codes: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce([codes == ord(character) for character in characters])
