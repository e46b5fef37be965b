"""Blocked Bloom filters for looking up single-character edits of words.

A word's hash is the sum of its code points, each multiplied by a pseudo-random positional weight.
The hash of an edit can therefore be derived in constant time without building the edited string.
Each block is a 64-bit integer holding all of a word's bits, so a lookup takes one memory access
(Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

BLOCK_BYTES = 8
_BITS_PER_KEY = 6


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    mixed_hashes = _splitmix64(~hashes)
    masks = np.zeros_like(hashes)
    for bit in range(_BITS_PER_KEY):
        masks |= np.uint64(1) << ((mixed_hashes >> (6 * bit)) & 63)
    return masks


def _weights(positions: np.ndarray) -> np.ndarray:
    """Return odd positional weights, so words that differ in one position never collide."""
    return _splitmix64(positions.view(np.uint64)) | 1


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])


class Edits(NamedTuple):
    """Parallel arrays of each edit's word index, position, and resulting length and hash."""

    words: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


class PackedWords:
    """A batch of words stored as one contiguous array of code points."""

    def __init__(self, words: Sequence[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        self._ends = np.cumsum(self.lengths)
        self._starts = self._ends - self.lengths
        self._word_at = np.repeat(np.arange(len(words)), self.lengths)
        self._places = np.arange(len(self._codes)) - self._starts[self._word_at]
        self._weights = _weights(self._places)
        self._sums = _prefix_sums(self._codes * self._weights)
        self.hashes = self._sums[self._ends] - self._sums[self._starts]

    def deletions(self) -> Edits:
        """Return all distinct one-character deletions, using the first position of repeated runs."""
        offsets = np.flatnonzero(
            (self._places == 0) | (self._codes != np.roll(self._codes, 1))
        )
        word_ids = self._word_at[offsets]
        shifted_sums = _prefix_sums(self._codes * _weights(self._places - 1))
        prefix_hashes = self._sums[offsets] - self._sums[self._starts[word_ids]]
        suffix_hashes = shifted_sums[self._ends[word_ids]] - shifted_sums[offsets + 1]
        return Edits(
            word_ids,
            self._places[offsets],
            self.lengths[word_ids] - 1,
            prefix_hashes + suffix_hashes,
        )

    def replacements(self, alphabet: Sequence[int]) -> Iterator[Edits]:
        """For each letter, yield the edits that substitute it for a lower code point."""
        order = np.argsort(self._codes)
        codes = self._codes[order]
        weights = self._weights[order]
        word_ids = self._word_at[order]
        positions = self._places[order]
        lengths = self.lengths[word_ids]
        partial_hashes = self.hashes[word_ids] - codes * weights
        for letter in map(np.uint64, alphabet):
            lower = slice(np.searchsorted(codes, letter))
            hashes = partial_hashes[lower] + letter * weights[lower]
            yield Edits(word_ids[lower], positions[lower], lengths[lower], hashes)


@dataclass(frozen=True)
class ShardLayout:
    """Contiguous filter shards, one per word length. ``lengths[i]`` has ``sizes[i]`` blocks."""

    lengths: np.ndarray
    sizes: np.ndarray

    @classmethod
    def sized_for(
        cls, words_by_length: dict[int, int], bits_per_word: int
    ) -> ShardLayout:
        lengths, word_counts = (
            np.array(sorted(words_by_length.items()), np.int64).reshape(-1, 2).T
        )
        return cls(lengths, -(-word_counts * bits_per_word // (8 * BLOCK_BYTES)))

    def stretches(self, max_bytes: int) -> list[range]:
        """Split the blocks into contiguous ranges of at most ``max_bytes``."""
        total = int(self.sizes.sum())
        step = max(max_bytes // BLOCK_BYTES, 1)
        return [
            range(start, min(start + step, total)) for start in range(0, total, step)
        ]

    def lengths_in(self, blocks: range) -> tuple[int, int]:
        """Return the minimum and maximum word length whose shards overlap ``blocks``."""
        shards = np.searchsorted(
            np.cumsum(self.sizes), [blocks[0], blocks[-1]], "right"
        )
        return tuple(self.lengths[shards].tolist())

    def blocks_of(self, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return each word's block index, or -1 if there is no shard for its length."""
        shards = np.minimum(
            np.searchsorted(self.lengths, lengths), len(self.lengths) - 1
        )
        shard_starts = np.cumsum(self.sizes) - self.sizes
        blocks = (
            shard_starts[shards]
            + (_splitmix64(hashes) >> 1).view(np.int64) % self.sizes[shards]
        )
        return np.where(self.lengths[shards] == lengths, blocks, -1)

    def entries(self, words: PackedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the block index and bit mask of each word."""
        return self.blocks_of(words.lengths, words.hashes), _bit_masks(words.hashes)


@dataclass(frozen=True)
class BloomFilters:
    """A contiguous range of Bloom filter blocks, stored in ``bits`` starting at ``first_block``."""

    shards: ShardLayout
    first_block: int
    bits: np.ndarray

    def positives(self, edits: Edits) -> Edits:
        """Return the edits that may be words, excluding those outside this block range."""
        offsets = self.shards.blocks_of(edits.lengths, edits.hashes) - self.first_block
        masks = _bit_masks(edits.hashes)
        is_set = self.bits.take(offsets, mode="clip") & masks == masks
        matches = np.flatnonzero(is_set & (offsets >= 0) & (offsets < len(self.bits)))
        return Edits(*(column[matches] for column in edits))
