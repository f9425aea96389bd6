"""Vectorized word tokenization for batches of texts.

A word is a run of letters, digits and combining marks, compared case-insensitively. Chinese and
Japanese are written without spaces, so each of their characters counts as a word.
"""

import unicodedata
from collections.abc import Sequence

import numpy as np

from skyvigil.llm.batches import chained, sizes_to_offsets, mix_hashes

_GAP, _JOINING, _ALONE = 0, 1, 2

# Kana and the CJK Unified Ideographs blocks.
_CJK_RANGES = (range(0x3040, 0x3100), range(0x3400, 0xA000), range(0x20000, 0x323B0))

_HASH_BASE = 0xC2B2AE3D27D4EB4D


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of `text`."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch.

    `folded` concatenates the case-folded texts, each followed by a newline, and `points` holds its code points.
    Word `i` is `folded[starts[i]:ends[i]]`. Text `t` has the words from `offsets[t]` to `offsets[t + 1]`.
    """

    def __init__(self, texts: Sequence[str]):
        lines = [f"{text.casefold()}\n" for text in texts]
        self.folded = "".join(lines)
        self.points = code_points(self.folded).astype(np.int64)
        counts = np.bincount(self.points)
        class_lookup = np.zeros(len(counts), np.uint8)
        distinct_points = np.flatnonzero(counts)
        class_lookup[distinct_points] = [
            _classify_code_point(point) for point in distinct_points.tolist()
        ]
        char_classes = class_lookup.take(self.points)
        continues_word = np.zeros(len(char_classes) + 1, bool)
        continues_word[1:-1] = (char_classes[1:] == _JOINING) & (
            char_classes[:-1] == _JOINING
        )
        self.starts = np.flatnonzero((char_classes != _GAP) & ~continues_word[:-1])
        self.ends = np.flatnonzero((char_classes != _GAP) & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(
            self.starts, sizes_to_offsets([len(line) for line in lines])
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across machines."""
        if len(self.starts) == 0:
            return np.empty(0, np.uint64)
        prefix_sums = np.full(len(self.points) + 1, _HASH_BASE, np.uint64)
        np.cumprod(prefix_sums, out=prefix_sums)
        # Scale each word's polynomial hash as if the word were at the end of the batch, making it position-independent.
        shift_factors = prefix_sums[::-1][self.starts]
        prefix_sums[1:] *= self.points.view(np.uint64)
        np.cumsum(prefix_sums, out=prefix_sums)
        inverse_shift = np.uint64(pow(_HASH_BASE, -len(prefix_sums), 1 << 64))
        return mix_hashes(
            (prefix_sums[self.ends] - prefix_sums[self.starts])
            * shift_factors
            * inverse_shift
        )

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Return the words at `indices` as strings."""
        return [
            self.folded[a:b]
            for a, b in zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        ]


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash of each n-gram of `n` consecutive words."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count]
    for shift in range(1, n):
        hashes = chained(hashes, word_hashes[shift : shift + count])
    return hashes


def _classify_code_point(point: int) -> int:
    if unicodedata.category(chr(point))[0] not in "LNM":
        return _GAP
    return _ALONE if any(point in block for block in _CJK_RANGES) else _JOINING
