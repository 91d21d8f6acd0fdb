"""Word shingling, MinHash signatures, and per-task similarity comparisons within a tile of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import xxhash

from nearcell.llm.batches import lengths_to_offsets

# Maximum probability that verification rejects a pair exactly at the similarity threshold.
_FALSE_REJECTION_RATE = 1e-6

# Number of shingles hashed per chunk, chosen so that the hash matrix fits in the CPU cache.
_CHUNK_SIZE = 256

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are similar if their sets of shingles (`shingle_words` consecutive words) have a Jaccard similarity of at
    least `percent` percent. A signature has `bands` * `rows` MinHash values. With the defaults, the probability that
    two texts share no band is 5e-6 at similarity 0.8 and 6e-9 at 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.rows) < 1
            or not 0 < self.percent <= 100
            or not 0 < self.bands <= 256
        ):
            raise ValueError(f"invalid parameters: {self}")

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles in a UTF-8 text.

        ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than `shingle_words`
        words yields a single shingle of all its words, and a text with no words yields none.
        """
        words = (text or b"").lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = max(1, min(self.shingle_words, len(words)))
        hashes = word_hashes[: len(words) - width + 1]
        for offset in range(1, width):
            hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + word_hashes[
                offset : offset + len(hashes)
            ]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def hash_family(self) -> np.ndarray:
        """Return the coefficients of the multiply-add-shift hashes, which are strongly universal on 32-bit keys."""
        return np.random.PCG64(self.seed).random_raw((2, self.bands * self.rows, 1))

    def least_agreement(self) -> int:
        """Return the minimum number of matching MinHash values required for an exact similarity check.

        Pairs with fewer matches are very unlikely to be similar.
        """
        num_hashes = self.bands * self.rows
        threshold = self.percent / 100
        binomial_pmf = (
            math.comb(num_hashes, k)
            * threshold**k
            * (1 - threshold) ** (num_hashes - k)
            for k in range(num_hashes + 1)
        )
        return sum(cdf <= _FALSE_REJECTION_RATE for cdf in accumulate(binomial_pmf))

    def are_similar(
        self, intersection_sizes: np.ndarray, total_sizes: np.ndarray
    ) -> np.ndarray:
        """Check the exact Jaccard threshold, given each pair's intersection size and the sum of its set sizes."""
        return 100 * intersection_sizes >= self.percent * (
            total_sizes - intersection_sizes
        )


def signature(shingles: np.ndarray, hash_family: np.ndarray) -> bytes:
    """Compute a set's MinHash signature. Values are only compared for equality, so each is truncated to 16 bits."""
    multipliers, addends = hash_family
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    keys = shingles >> 32
    for start in range(0, len(keys), _CHUNK_SIZE):
        hashes = multipliers * keys[start : start + _CHUNK_SIZE]
        hashes += addends
        np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
    return (min_hashes >> 32).astype("<u2").tobytes()


def find_signature_matches(
    signatures: Sequence[bytes],
    component_ids: np.ndarray,
    sides: Sequence[np.ndarray],
    band: int,
    rows_per_band: int,
    min_matches: int,
) -> np.ndarray:
    """Return the indices of tile members that match a member on the opposite side and in a different component.

    A match requires at least `min_matches` equal MinHash values. Pairs that also share a band before `band` are
    skipped because that earlier band handles them.
    """
    left, right = sides
    min_hashes = np.frombuffer(b"".join(signatures), "<u2").reshape(len(signatures), -1)
    right_min_hashes = np.ascontiguousarray(min_hashes[right].T)
    count_dtype = np.min_scalar_type(min_hashes.shape[1])
    verified = np.zeros(len(signatures), bool)
    for member in left:
        is_equal = right_min_hashes == min_hashes[member, :, None]
        is_match = is_equal.view(np.uint8).sum(axis=0, dtype=count_dtype) >= min_matches
        is_match &= component_ids[right] != component_ids[member]
        if is_match.any():
            is_match &= (
                ~is_equal[: band * rows_per_band]
                .reshape(band, rows_per_band, len(right))
                .all(axis=1)
                .any(axis=0)
            )
            verified[right[is_match]] = True
            verified[member] |= is_match.any()
    return np.flatnonzero(verified)


def find_verified_edges(
    shingle_sets: Sequence[np.ndarray],
    component_ids: np.ndarray,
    sides: Sequence[np.ndarray],
    minhash: MinHash,
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over components linked by similar sets on opposite sides of a tile."""
    left, right = sides
    component_ids = component_ids.copy()
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, occurrences = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    # Shingles unique to one member cannot be in an intersection. The remaining count is an upper bound on its size.
    shared_ids = [
        ids[occurrences[ids] > 1]
        for ids in np.split(shingle_ids, lengths_to_offsets(sizes)[1:-1])
    ]
    shared_sizes = np.array([len(ids) for ids in shared_ids])
    shingle_mask = np.zeros(len(occurrences), bool)
    for member in left:
        candidates = right[component_ids[right] != component_ids[member]]
        upper_bounds = np.minimum(shared_sizes[member], shared_sizes[candidates])
        candidates = candidates[
            minhash.are_similar(upper_bounds, sizes[member] + sizes[candidates])
        ]
        if not len(candidates):
            continue
        shingle_mask[shared_ids[member]] = True
        hits = shingle_mask[
            np.concatenate([shared_ids[candidate] for candidate in candidates])
        ]
        shingle_mask[shared_ids[member]] = False
        intersection_sizes = np.add.reduceat(
            hits, lengths_to_offsets(shared_sizes[candidates])[:-1], dtype=np.int64
        )
        matched_components = np.unique(
            component_ids[
                candidates[
                    minhash.are_similar(
                        intersection_sizes, sizes[member] + sizes[candidates]
                    )
                ]
            ]
        )
        yield from (
            (int(component_ids[member]), component_id)
            for component_id in matched_components.tolist()
        )
        component_ids[np.isin(component_ids, matched_components)] = component_ids[
            member
        ]
