"""Word and shingle hashes of many texts at once, with numpy.

A word is a run of bytes other than the six ASCII white-space characters.
Texts are hashed in blocks of bounded size, so memory does not depend on how
many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000

_random = np.random.default_rng(20240607)
_BYTE_CODES = _random.integers(1, 2**64, 256, dtype=np.uint64)
_PLACE_CODES = _random.integers(1, 2**64, 4096, dtype=np.uint64) | np.uint64(1)
_WORD_CODES = _random.integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Word hashes of consecutive texts; text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every window of ``size`` words.

        A text with fewer words has one shingle, its whole sequence; a text
        without words has none.
        """
        return self.rated_shingles(size, None)[:2]

    def rated_shingles(self, size: int, ratings: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Shingles as above, each with the lowest rating of its words.

        ``ratings`` is a table looked up by a word hash's low bits.
        """
        counts = np.diff(self.bounds)
        windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        text = np.repeat(np.arange(len(counts)), windows)
        begin = np.cumsum(windows) - windows
        at = np.arange(len(text)) - begin[text] + self.bounds[:-1][text]
        last = self.bounds[1:][text]
        padded = np.concatenate([self.hashes, np.zeros(size, dtype=np.uint64)])
        total = np.zeros(len(text), dtype=np.uint64)
        lowest = np.full(len(text), 255, dtype=np.uint8)
        for i in range(size):
            inside = at + i < last
            total += np.where(inside, padded[at + i] * _WORD_CODES[i], np.uint64(0))
            if ratings is not None:
                rating = ratings[padded[at + i] & np.uint64(len(ratings) - 1)]
                np.minimum(lowest, rating, out=lowest, where=inside)
        return mixed(total), text, lowest


def words(texts: pa.Array, fold_case: bool = False) -> Iterator[Words]:
    """Word hashes of an Arrow string array, null texts counting as empty.

    ``fold_case`` treats A-Z as a-z.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    codes = _BYTE_CODES[_FOLDED] if fold_case else _BYTE_CODES
    first = 0
    while first < len(texts):
        until = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        edges = offsets[first : until + 1] - offsets[first]
        yield Words(first, *_hashed(data[offsets[first] : offsets[until]], edges, codes))
        first = until


def _hashed(data: np.ndarray, edges: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = _IS_WORD[data]
    opens = in_word.copy()
    opens[1:] &= ~in_word[:-1]
    starts = edges[:-1][edges[:-1] < len(data)]
    opens[starts] = in_word[starts]
    kept = np.flatnonzero(in_word)
    heads = np.flatnonzero(opens[kept])
    if not len(heads):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(edges), dtype=np.int64)
    lengths = np.diff(np.append(heads, len(kept)))
    place = np.arange(len(kept)) - np.repeat(heads, lengths)
    coded = codes[data[kept]] * _PLACE_CODES[place & 4095]
    hashes = mixed(np.add.reduceat(coded, heads) + lengths.astype(np.uint64))
    return hashes, np.searchsorted(kept[heads], edges)
