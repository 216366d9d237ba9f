"""Shingling, b-bit MinHash signatures and multi-index hash keys.

See Li and König, "b-Bit Minwise Hashing", 2010, and Norouzi, Punjani and Fleet, "Fast Search in
Hamming Space with Multi-Index Hashing", 2012.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillroll.llm import arrays
from tillroll.llm.tasks import Columns

_WORD_BYTE_MASK = ~arrays.build_byte_mask(arrays.WHITE_SPACE)
_CHUNK_BITS, _PARITY_BITS = 48, 1024
_MAX_FALSE_NEGATIVE_RATE = 0.01


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity threshold and MinHash scheme for near-duplicate detection.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set contains its
    distinct n-grams of ``shingle_words`` words; a shorter text becomes a single shingle. Two texts
    are near duplicates if the Jaccard similarity of their sets is at least ``percent``.

    A signature has ``chunks`` chunks of ``chunk_hashes`` MinHash values, each truncated to ``bits``
    bits. If two signatures differ in at most ``max_distance`` values, then by the pigeonhole
    principle some chunk has at most ``chunk_errors`` mismatches. A key is generated for each
    combination of mismatch positions, so every such pair shares a key.
    """

    shingle_words: int = 5
    percent: int = 80
    bits: int = 8
    chunks: int = 22
    chunk_hashes: int = 6
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent must be from 1 to 100")
        if (
            self.bits * self.chunk_hashes > _CHUNK_BITS
            or self.chunk_errors >= self.chunk_hashes
        ):
            raise ValueError(
                f"a chunk holds up to {_CHUNK_BITS} bits, and more hashes than errors"
            )
        if self.miss_rate > _MAX_FALSE_NEGATIVE_RATE:
            raise ValueError(
                f"{self.miss_rate:.0%} of the weakest links would be missed"
            )

    @property
    def max_distance(self) -> int:
        """Maximum Hamming distance of a candidate pair, counted in MinHash values."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def miss_rate(self) -> float:
        """Probability that a pair exactly at the similarity threshold exceeds ``max_distance``.

        This false negative rate drops quickly as similarity rises above ``percent``.
        """
        n = self.chunks * self.chunk_hashes
        p = (1 - self.percent / 100) * (1 - 0.5**self.bits)
        upper_tail = range(self.max_distance + 1, n + 1)
        return sum(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in upper_tail)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the full shingle set of a UTF-8 text."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def links(self, left: set, right: set) -> bool:
        """Return whether two shingle sets, not both empty, meet the Jaccard threshold."""
        overlap = len(left & right)
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute ``n_shingles``, ``set_digest`` and ``sketch`` for each text.

        Identical shingle sets have the same digest. A sketch is a sequence of 64-bit integers: the
        signature chunks, the set size, and a parity bitmap marking which of 1,024 hash bins contain
        an odd number of shingles.
        """
        hashes, offsets = self._shingle_hashes(texts)
        sizes = np.diff(offsets)
        row_indices = arrays.get_parent_indices(offsets)
        bins = row_indices * _PARITY_BITS + (hashes & (_PARITY_BITS - 1)).view(np.int64)
        parity = np.zeros(len(texts) * _PARITY_BITS, np.uint8)
        np.add.at(parity, bins, np.uint8(1))
        bitmap = np.packbits(parity & 1).view(np.uint64).reshape(len(texts), -1)
        signatures = self._signatures(hashes, offsets)
        sketches = np.column_stack([signatures, sizes.view(np.uint64), bitmap])
        return {
            "n_shingles": sizes,
            "set_digest": [
                xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets)
            ],
            "sketch": [row.tobytes() for row in sketches],
        }

    def unpack(self, sketches: pa.Array) -> np.ndarray:
        """Deserialize sketches into a matrix with one row per sketch."""
        values = arrays.flat_bytes(sketches)[0].view(np.uint64)
        return values.reshape(-1, self.chunks + 1 + _PARITY_BITS // 64)

    def keys(self, sketches: np.ndarray) -> np.ndarray:
        """Return each sketch's LSH keys, one per chunk and combination of mismatch positions.

        A key is the chunk with those positions masked out, tagged to identify the chunk and mask.
        """
        masked = sketches[:, : self.chunks, None] & self._key_masks
        n_keys = self.chunks * len(self._key_masks)
        return masked.reshape(-1, n_keys).view(np.int64) | (
            np.arange(n_keys) << _CHUNK_BITS
        )

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return row-wise Hamming distances between signatures, counted in MinHash values."""
        diff_bits = folded = left[:, : self.chunks] ^ right[:, : self.chunks]
        for shift in range(1, self.bits):
            folded = folded | (diff_bits >> shift)
        low_bit_mask = sum(
            1 << (self.bits * position) for position in range(self.chunk_hashes)
        )
        return np.bitwise_count(folded & low_bit_mask).sum(axis=1, dtype=np.int64)

    def may_link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return False for pairs whose set sizes or parity bitmaps rule out a match.

        This prefilter has no false negatives: each differing bit implies at least one shingle in
        the symmetric difference of the two sets.
        """
        a = left[:, self.chunks].view(np.int64)
        b = right[:, self.chunks].view(np.int64)
        diff_bits = left[:, self.chunks + 1 :] ^ right[:, self.chunks + 1 :]
        min_diff = np.maximum(
            np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64), abs(a - b)
        )
        return (100 + self.percent) * min_diff <= (100 - self.percent) * (a + b)

    @cached_property
    def _key_masks(self) -> np.ndarray:
        subsets = combinations(
            range(self.chunk_hashes), self.chunk_hashes - self.chunk_errors
        )
        masks = [
            sum((2**self.bits - 1) << (self.bits * i) for i in subset)
            for subset in subsets
        ]
        return np.array(masks, np.uint64)

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and the per-text offsets."""
        data, offsets = arrays.flat_bytes(pc.ascii_lower(texts))
        words = arrays.split_words(
            data, offsets, arrays.translate(data, _WORD_BYTE_MASK)
        )
        encoded = words.values.dictionary_encode()
        n_words = np.diff(words.bounds)
        vocab_hashes = np.fromiter(
            map(xxh3_64_intdigest, arrays.to_pylist(encoded.dictionary)), np.uint64
        )

        # Zero-pad the end of each text so that a short text still produces one full shingle.
        padding = self.shingle_words - 1
        starts = arrays.lengths_to_offsets(n_words + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[arrays.concat_ranges(starts[:-1], n_words)] = vocab_hashes[
            encoded.indices.to_numpy()
        ]
        hashes = np.zeros(starts[-1], np.uint64)
        for i in range(self.shingle_words):
            hashes = arrays.mix64(hashes + padded[i : i + len(hashes)])
        ends = starts[:-1] + np.maximum(n_words - padding, n_words > 0)
        hash_sets = [
            arrays.sorted_distinct(hashes[start:end])
            for start, end in zip(starts, ends)
        ]
        return np.concatenate(hash_sets), arrays.lengths_to_offsets(
            list(map(len, hash_sets))
        )

    def _signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        non_empty = np.diff(offsets) > 0
        n_hashes = self.chunks * self.chunk_hashes
        factors = (
            arrays.mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        values = (hashes >> 32).astype(np.uint32) | 1
        starts = offsets[:-1][non_empty]
        minhashes = np.zeros((len(non_empty), n_hashes), np.uint64)
        minhashes[non_empty] = np.column_stack(
            [np.minimum.reduceat(values * f, starts) for f in factors]
        )
        truncated = arrays.mix64(minhashes) >> (64 - self.bits)
        truncated = truncated.reshape(-1, self.chunks, self.chunk_hashes)
        return (
            truncated << (self.bits * np.arange(self.chunk_hashes, dtype=np.uint64))
        ).sum(axis=2)
