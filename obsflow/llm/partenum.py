"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Sets with a Jaccard similarity of at least ``t`` have similar sizes, and a Hamming distance of at most
``(1 - t) / (1 + t)`` times their combined size. Sizes are therefore bucketed into bands wide enough that similar
sets fall in the same or adjacent bands. Each set gets signatures for its own band and for the next one.

A band partitions the shingle space into parts, and each part into ``cells``. There are enough parts
that, in some of them, two similar sets differ in at most ``tolerated`` cells. A set gets one
signature for each part and each way of omitting that many cells, so similar sets share a signature.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from obsflow.llm.arrays import (
    TokenizedTexts,
    expand,
    mix64,
    counts_to_offsets,
    rolling_hashes,
    run_starts,
    hash_to_bucket,
)


def shingle_sets(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text.

    A shingle is ``width`` consecutive ASCII-lowercased words, or all words of a shorter text.
    """
    words = TokenizedTexts.split([text.lower() for text in texts])
    padding = (width - 1) * np.arange(len(texts))
    word_hashes = np.zeros(len(words.starts) + (width - 1) * len(texts), np.uint64)
    word_hashes[np.arange(len(words.starts)) + np.repeat(padding, words.counts)] = (
        words.hashes()
    )
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    text_idx, position = expand(counts)
    shingles = rolling_hashes(word_hashes, width)[
        (words.first[:-1] + padding)[text_idx] + position
    ]
    for start, end in itertools.pairwise(counts_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    distinct = run_starts(text_idx, shingles)
    return shingles[distinct], np.bincount(text_idx[distinct], minlength=len(texts))


@dataclass(frozen=True)
class SignatureBands:
    """Two entries per set (its own band and the next), each with a part count and the maximum distance to a match."""

    band: np.ndarray
    parts: np.ndarray
    max_distance: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme. ``cells``, ``tolerated`` and ``slack`` affect performance but never results.

    ``slack`` is the ratio of the part count to the minimum required. Extra parts make similar sets share
    many signatures, so each set's most frequent ones can be pruned.
    """

    threshold: Fraction
    cells: int = 3
    tolerated: int = 1
    slack: float = 1.5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 <= self.tolerated < self.cells
            and self.slack >= 1
        ):
            raise ValueError(
                "PartEnum needs 0 < threshold <= 1, 0 <= tolerated < cells and slack >= 1"
            )

    @property
    def per_part(self) -> int:
        """The number of signatures per part."""
        return math.comb(self.cells, self.tolerated)

    def proven_distances(self) -> list[int]:
        """Return lower bounds on the Hamming distance within a part, indexed by the number of mismatched signatures."""
        match_counts = [
            math.comb(self.cells - diffs, self.tolerated - diffs)
            for diffs in range(self.tolerated + 1)
        ]
        return [
            sum(count > self.per_part - n for count in match_counts)
            for n in range(self.per_part + 1)
        ]

    def signings(self, sizes: np.ndarray) -> SignatureBands:
        """Compute the signature bands for sets of the given sizes. The empty set has no parts."""
        numer, denom = self.threshold.as_integer_ratio()
        upper_bounds = [0]
        while len(upper_bounds) < 2 or upper_bounds[-2] < sizes.max(initial=0):
            lower = upper_bounds[-1] + 1
            upper_bounds.append(max(lower * denom // numer, lower + lower // 8))
        band = (np.searchsorted(upper_bounds, sizes)[:, None] + [0, 1]).ravel()
        size = np.repeat(sizes, 2)
        upper = np.array(upper_bounds)[band]
        band_distance = 2 * upper * (denom - numer) // (denom + numer)
        parts = np.ceil(self.slack * (band_distance + 1) / (self.tolerated + 1)).astype(
            np.int64
        )
        max_match_size = np.minimum(upper, size * denom // numer)
        return SignatureBands(
            band,
            parts * (size > 0),
            (size + max_match_size) * (denom - numer) // (denom + numer),
        )

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute signatures from ``shingle_sets`` output: one row of ``per_part`` values per set, band and part."""
        bands = self.signings(sizes)
        cell_offsets = counts_to_offsets(bands.parts * self.cells)
        cell_hashes, rehashed = np.zeros(cell_offsets[-1], np.uint64), mix64(shingles)
        for band_offset in (0, 1):
            cell = hash_to_bucket(
                shingles, np.repeat(bands.parts[band_offset::2] * self.cells, sizes)
            )
            np.add.at(
                cell_hashes,
                np.repeat(cell_offsets[band_offset:-1:2], sizes) + cell,
                rehashed,
            )
        cell_hashes = cell_hashes.reshape(-1, self.cells)
        entry_idx, part = expand(bands.parts)
        salt = (bands.band[entry_idx] << 40 | part) * self.per_part
        subsets = enumerate(
            itertools.combinations(range(self.cells), self.cells - self.tolerated)
        )
        return np.stack(
            [
                sum((cell_hashes[:, c] for c in subset), mix64(salt + i))
                for i, subset in subsets
            ],
            axis=1,
        )

    def may_have_partner(
        self, sizes: np.ndarray, set_idx: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the sets that may match another set, given the positions of all their shared signatures."""
        bands = self.signings(sizes)
        part_offsets = counts_to_offsets(bands.parts)
        shared_counts = np.bincount(
            part_offsets[2 * set_idx] + positions // self.per_part,
            minlength=part_offsets[-1],
        )
        cum_distance = counts_to_offsets(
            np.array(self.proven_distances())[self.per_part - shared_counts]
        )
        return (
            (np.diff(cum_distance[part_offsets]) <= bands.max_distance)
            .reshape(-1, 2)
            .any(axis=1)
        )

    def rarest(
        self, bands: SignatureBands, signatures: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Apply a prefix filter, returning the positions of the rarest signatures for each set and band.

        Enough are kept that a similar set must share one. All sets use the same signature order, and those
        before the first shared one are mismatches, so the distance lower bound they imply is within
        ``max_distance`` if the sets are similar.
        """
        counts = bands.parts * self.per_part
        entry_idx, _ = expand(counts)
        order = np.lexsort((signatures, frequencies, entry_idx))
        ranks_by_part = np.argsort(order // self.per_part, kind="stable").reshape(
            -1, self.per_part
        )
        increments = np.empty(len(order), np.int64)
        increments[ranks_by_part] = np.diff(self.proven_distances())
        cum_distance = counts_to_offsets(increments)
        return order[
            cum_distance[:-1] - cum_distance[counts_to_offsets(counts)[entry_idx]]
            <= bands.max_distance[entry_idx]
        ]
