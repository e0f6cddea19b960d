"""A bidirectional FM-index over the words of some texts, for short phrases.

The rows of the index are the places of the texts, ordered by the next DEPTH
words; a phrase is a range of rows. ``before`` has the word before each place
and ``after`` the word after each place of the same index over the texts read
backwards. From the range of a phrase in both, either one gives the ranges of
all phrases that are a word longer, with their counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from microsurvey.llm.common import mixed

#: Words of the longest phrases.
DEPTH = 4
_ODD = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Phrases:
    """Phrases as ranges: ``words`` has a row of word numbers for each, ``rows``
    and ``back`` where its range starts in both directions."""

    words: np.ndarray
    rows: np.ndarray
    back: np.ndarray
    counts: np.ndarray

    def where(self, some: np.ndarray) -> Phrases:
        return Phrases(self.words[some], self.rows[some], self.back[some], self.counts[some])


def phrase_hashes(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A hash of each row of word numbers that depends on the words alone."""
    found = np.zeros(len(words), np.uint64)
    for column in words.T:
        found = mixed(found * _ODD + hashes[column])
    return found


def words_before(text: np.ndarray, kinds: int) -> np.ndarray:
    """For the places of a text of word numbers, ordered by the next DEPTH
    words, the word before each. The text ends with 0, which parts passages."""
    pairs = text.astype(np.int64) * kinds
    pairs[:-1] += text[1:]
    order = np.argsort(pairs)
    ranks = np.zeros(len(text) + 2, np.int64)
    ranks[order] = np.cumsum(np.diff(pairs[order], prepend=-1) > 0)
    return np.roll(text, 1)[np.argsort(ranks[:-2] * (len(text) + 1) + ranks[2:])].astype(np.int32)


class PhraseIndex:
    def __init__(self, before: np.ndarray, after: np.ndarray, kinds: int):
        self.before, self.after, self.kinds = before, after, kinds
        self.counts = np.bincount(before, minlength=kinds)
        self.starts = np.cumsum(self.counts) - self.counts

    @classmethod
    def of(cls, text: np.ndarray, kinds: int) -> PhraseIndex:
        backwards = np.append(text[:-1][::-1], text[-1:])
        return cls(words_before(text, kinds), words_before(backwards, kinds), kinds)

    def single_words(self) -> Phrases:
        words = np.arange(1, self.kinds)
        return Phrases(words[:, None], self.starts[1:], self.starts[1:], self.counts[1:])

    def longer(self, phrases: Phrases, forwards: bool) -> Phrases:
        """All phrases with one more word after (or before) one of ``phrases``."""
        beside, rows, other = (self.after, phrases.back, phrases.rows) if forwards else (self.before, phrases.rows, phrases.back)
        ends = np.cumsum(phrases.counts)
        begins = ends - phrases.counts
        row = np.arange(ends[-1] if len(ends) else 0) + np.repeat(rows - begins, phrases.counts)
        key = np.repeat(np.arange(len(rows)), phrases.counts) * self.kinds + beside[row]
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        counts = np.diff(np.append(first, len(key)))
        old, word = np.divmod(key[first], self.kinds)
        some = word > 0
        old, word, first, counts = old[some], word[some], first[some], counts[some]
        there = self._steps(beside)[row[order[first]]]
        within = other[old] + first - begins[old]
        words = phrases.words[old]
        if forwards:
            return Phrases(np.concatenate([words, word[:, None]], 1), within, there, counts)
        return Phrases(np.concatenate([word[:, None], words], 1), there, within, counts)

    def _steps(self, beside: np.ndarray) -> np.ndarray:
        """For each row, that of the place one word on."""
        steps = np.empty(len(beside), np.int64)
        steps[np.argsort(beside, kind="stable")] = np.arange(len(beside))
        return steps
