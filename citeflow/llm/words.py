"""Vectorised word tokenization for a batch of texts, with constant-time substring hashing."""

import itertools
import unicodedata
from collections.abc import Sequence

import numpy as np

from citeflow.llm.batches import sizes_to_offsets, splitmix64_mix

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """Texts split into lower-cased words: runs of characters whose Unicode category starts with one of ``categories``.

    ``codes`` holds the concatenated code points, with a space around each text and in place of each non-word character.
    Word ``i`` is ``codes[starts[i]:ends[i]]`` and belongs to text ``owners[i]``, at offset ``text_starts[owners[i]]``.
    """

    def __init__(self, texts: Sequence[str], categories: str = "LMN"):
        raw_codes = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32)
        translation_table = np.bincount(raw_codes).astype(np.uint32)
        distinct_codes = np.flatnonzero(translation_table)
        translation_table[distinct_codes] = [
            (
                ord(character.lower()[0])
                if unicodedata.category(character)[0] in categories
                else _SPACE
            )
            for character in map(chr, distinct_codes)
        ]
        self.codes = translation_table.take(raw_codes)
        boundaries = np.flatnonzero(np.diff(self.codes != _SPACE)) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self._powers = np.cumprod(np.full(len(raw_codes), _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(raw_codes) + 1, np.uint64)
        np.cumsum(self.codes * self._powers, out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return position-independent, signed 64-bit hashes of the given spans of ``codes``."""
        size = len(self.codes)
        aligned_hashes = (self._sums[ends] - self._sums[starts]) * self._powers[
            size - 1 - starts
        ]
        return splitmix64_mix(
            aligned_hashes * np.uint64(pow(_HASH_BASE, -size, 1 << 64))
        ).view(np.int64)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of one occurrence of each distinct word, and the inverse index of every word into these."""
        hashes, inverse = np.unique(
            self.hashes(self.starts, self.ends), return_inverse=True
        )
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[inverse] = np.arange(len(inverse))
        return unique_indices, inverse

    def by_text(self) -> list[list[str]]:
        """Return the words of each text as strings."""
        normalised = self.codes.tobytes().decode("utf-32-le")
        return [
            normalised[start:end].split()
            for start, end in itertools.pairwise(self.text_starts.tolist())
        ]
