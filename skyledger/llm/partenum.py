"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins").

Sets are grouped into size bands so that similar sets fall in the same or adjacent bands. Each set gets signatures for
its own band and the next, and within a band the Jaccard threshold becomes a bound k on the Hamming distance. The
shingle domain is hashed into parts of three cells, and each pair of cells in a part yields one signature: a hash of
the set's shingles in those cells. Two sets share all three signatures of a part in which they agree, and still share
one if they differ by a single shingle. With more than k / 2 parts, similar sets therefore always share a signature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    mix_hash64,
    window_hashes,
)
from skyledger.llm.words import TokenizedTexts

_CELLS = 3
# Parts per unit of Hamming distance. The excess over 0.5 provides redundant signatures that a set can safely drop.
_PARTS_PER_DIFFERENCE = 0.625
_MAX_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, along with the per-text offsets.

    ASCII letters are lowercased. A text shorter than `width` words yields one shingle; one without words yields none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0)
    shingles, offsets = window_hashes(
        padded, lengths_to_offsets(words.counts + pad_counts), width
    )
    shingles = mix_hash64(shingles)
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for finding sets with a Jaccard similarity of at least `min_percent`."""

    min_percent: int

    def signatures(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all signatures and the set index of each. A signature's lowest bit is the parity of its band."""
        sizes = np.diff(offsets)
        shingle_set_ids = offsets_to_row_indices(offsets)
        signatures, signature_set_ids = [], []
        for band, n_parts, max_distance in self._bands(sizes):
            cell_offsets = lengths_to_offsets(_CELLS * n_parts)
            # The upper 32 bits of a shingle's hash, read as a fraction, select its cell.
            cells = cell_offsets[shingle_set_ids] + (
                (shingles >> np.uint64(32)).view(np.int64)
                * (_CELLS * n_parts)[shingle_set_ids]
                >> 32
            )
            cell_sums = np.zeros(cell_offsets[-1], np.uint64)
            np.add.at(cell_sums, cells, shingles)
            leave_one_out_sums = (
                np.repeat(cell_sums.reshape(-1, _CELLS).sum(axis=1), _CELLS) - cell_sums
            )

            set_ids = offsets_to_row_indices(cell_offsets)
            cell_keys = (
                band[set_ids] << 32 | np.arange(len(set_ids)) - cell_offsets[set_ids]
            )
            band_signatures = (
                mix_hash64(leave_one_out_sums + mix_hash64(cell_keys)).view(np.int64)
                & ~1
                | band[set_ids] & 1
            )
            # At distance 0 only identical sets match, and those are already found by fingerprint.
            signatures.append(band_signatures[max_distance[set_ids] > 0])
            signature_set_ids.append(set_ids[max_distance[set_ids] > 0])
        return np.concatenate(signatures), np.concatenate(signature_set_ids)

    def spare_signatures(self, sizes: np.ndarray) -> np.ndarray:
        """Count, per set and band parity, the signatures it can drop while still sharing one with every similar set."""
        spare_counts = np.zeros((len(sizes), 2), np.int32)
        for band, n_parts, max_distance in self._bands(sizes):
            spare_counts[np.arange(len(sizes)), band & 1] = (
                np.maximum(3 * n_parts - 2 * max_distance, 2 * n_parts - max_distance)
                - 1
            )
        return spare_counts

    def _bands(
        self, sizes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return (band index, part count, maximum Hamming distance to a match) for each set's own band and the next."""
        band_ends, max_size = [0], sizes.max(initial=0)
        while len(band_ends) < 2 or band_ends[-2] < max_size:
            band_ends.append(self._largest_partner(band_ends[-1] + 1))
        band_ends = np.array(band_ends)
        band = np.searchsorted(band_ends, sizes)
        max_match_size = self._largest_partner(sizes)
        n_parts = (self._distance(2 * band_ends) * _PARTS_PER_DIFFERENCE).astype(
            np.int64
        ) + 1
        return [
            (band, n_parts[band], self._distance(sizes + band_ends[band])),
            (
                band + 1,
                n_parts[band + 1],
                np.where(
                    max_match_size > band_ends[band],
                    self._distance(sizes + max_match_size),
                    0,
                ),
            ),
        ]

    def _largest_partner(self, size):
        return 100 * size // self.min_percent

    def _distance(self, combined_sizes: np.ndarray) -> np.ndarray:
        return combined_sizes * (100 - self.min_percent) // (100 + self.min_percent)


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product over the shingles that occur in multiple sets."""
    sizes = np.array([len(shingles) for shingles in sets])
    all_shingles = np.concatenate(sets)
    order = np.argsort(all_shingles, kind="stable")
    is_first = np.concatenate([[True], np.diff(all_shingles[order]) != 0, [True]])
    is_shared = ~(is_first[:-1] & is_first[1:])
    rows = offsets_to_row_indices(lengths_to_offsets(sizes))[order[is_shared]]
    columns = np.cumsum(is_first[:-1][is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    block_width = _MAX_MATRIX_CELLS // len(sets) + 1
    for block_start in range(0, columns.max(initial=-1) + 1, block_width):
        start, stop = np.searchsorted(columns, [block_start, block_start + block_width])
        incidence = np.zeros(
            (len(sets), columns[stop - 1] - block_start + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - block_start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
