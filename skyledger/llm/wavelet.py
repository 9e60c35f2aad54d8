"""Token shard file format: a block-compressed wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Token IDs are remapped to symbols in descending order of frequency. Bit plane 0 stores the most significant bit of
each symbol; the symbols are then stably partitioned on that bit, zeros first, and the next plane stores the next
bit in the new order. The high-order planes are mostly zeros and compress well. Each plane is split into blocks
with a cumulative count of the preceding set bits, so rank and select decompress one block per plane.

    magic | zstd blocks, plane by plane | directory (NumPy .npz) | directory size (8 bytes, little-endian)
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
import zstandard

from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.tokens import TOKEN_ID

MAGIC = b"WAVELET1"
BLOCK_BITS = 1 << 16


def write_shard(
    out: pa.NativeFile,
    token_ids: np.ndarray,
    doc_ids: pa.Array,
    doc_offsets: np.ndarray,
) -> None:
    """Write the documents' concatenated `token_ids` as a shard. Document i starts at `doc_offsets[i]`."""
    frequencies = np.bincount(token_ids)
    alphabet = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    token_to_symbol = np.zeros(len(frequencies), np.min_scalar_type(len(alphabet)))
    token_to_symbol[alphabet] = np.arange(len(alphabet))
    symbols = token_to_symbol[token_ids]
    compressor = zstandard.ZstdCompressor(1, write_checksum=True)
    block_sizes = []
    ones_before = []

    out.write(MAGIC)
    for bit in reversed(range(max((len(alphabet) - 1).bit_length(), 1))):
        is_one = (symbols & (1 << bit)) != 0
        packed = np.packbits(is_one)
        blocks = np.split(packed, range(BLOCK_BITS // 8, len(packed), BLOCK_BITS // 8))
        block_sizes += [out.write(compressor.compress(block)) for block in blocks]
        ones_before.append(
            lengths_to_offsets([np.bitwise_count(block).sum() for block in blocks])
        )
        symbols = np.concatenate([symbols.compress(~is_one), symbols.compress(is_one)])

    directory = io.BytesIO()
    np.savez_compressed(
        directory,
        alphabet=alphabet.astype(TOKEN_ID),
        ones_before=np.array(ones_before),
        block_offsets=len(MAGIC) + lengths_to_offsets(block_sizes),
        doc_ids=doc_ids.fill_null(0).to_numpy(),
        doc_id_is_null=doc_ids.is_null().to_numpy(zero_copy_only=False),
        doc_offsets=doc_offsets,
    )
    out.write(directory.getvalue() + len(directory.getvalue()).to_bytes(8, "little"))


class Shard:
    """Reader for a shard file. Only the directory is held in memory; blocks are read on demand."""

    def __init__(self, file: pa.NativeFile):
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("Not a token shard")
        directory_size = int.from_bytes(file.read_at(8, file.size() - 8), "little")
        directory = np.load(
            io.BytesIO(file.read_at(directory_size, file.size() - 8 - directory_size))
        )
        self.doc_ids = pa.array(directory["doc_ids"], mask=directory["doc_id_is_null"])
        self.doc_offsets = directory["doc_offsets"]
        self.size = int(self.doc_offsets[-1])
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._alphabet = directory["alphabet"]
        self._block_offsets = directory["block_offsets"]
        self._ones_before = directory["ones_before"]
        self._planes, self._blocks = self._ones_before[:, 1:].shape
        self._zeros = self.size - self._ones_before[:, -1]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            rank_before, rank_after = self._rank(
                plane, np.concatenate([positions, positions + 1])
            ).reshape(2, -1)
            symbols = 2 * symbols + rank_after - rank_before
            positions = np.where(
                rank_after > rank_before,
                self._zeros[plane] + rank_before,
                positions - rank_before,
            )
        return self._alphabet[symbols]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of `token` in the range [start, stop)."""
        lower, upper = self._descend(
            self._bits_of(token), start, self.size if stop is None else stop
        )
        return int(upper - lower)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of `token` in ascending order."""
        bits = self._bits_of(token)
        positions = np.arange(*self._descend(bits, 0, self.size))
        for plane, bit in reversed(list(enumerate(bits))):
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def tokens(self) -> np.ndarray:
        """Decode all tokens by inverting the stable partitions from the last plane to the first."""
        symbols = np.zeros(self.size, np.min_scalar_type(len(self._alphabet)))
        for bit, plane in enumerate(reversed(range(self._planes))):
            is_one = np.concatenate(
                [self._block(plane, block) for block in range(self._blocks)]
            )
            zeros, ones = np.split(symbols, [self._zeros[plane]])
            symbols = np.empty_like(symbols)
            symbols[np.flatnonzero(~is_one)] = zeros
            symbols[np.flatnonzero(is_one)] = ones | (1 << bit)
        return self._alphabet[symbols]

    def _bits_of(self, token: int) -> list[int]:
        """Return the token's bit in each plane, or an empty list if the token is not in the shard."""
        matches = np.flatnonzero(self._alphabet == token)
        return (
            [int(matches[0]) >> bit & 1 for bit in reversed(range(self._planes))]
            if len(matches)
            else []
        )

    def _descend(self, bits: list[int], start: int, stop: int) -> np.ndarray:
        """Map a token's occurrences in [start, stop) to their contiguous range after the last plane's partition."""
        bounds = np.array([start, stop if bits else start])
        for plane, bit in enumerate(bits):
            ranks = self._rank(plane, bounds)
            bounds = self._zeros[plane] + ranks if bit else bounds - ranks
        return bounds

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position in the plane."""
        blocks = np.minimum(positions // BLOCK_BITS, self._blocks - 1)
        ranks = self._ones_before[plane, blocks]
        for block in np.unique(blocks):
            in_block = blocks == block
            ranks[in_block] += lengths_to_offsets(self._block(plane, block))[
                positions[in_block] - block * BLOCK_BITS
            ]
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` in the plane, for each zero-based k in `ranks`."""
        ones_before = self._ones_before[plane, :-1]
        block_ranks = (
            ones_before if bit else np.arange(self._blocks) * BLOCK_BITS - ones_before
        )
        blocks = np.searchsorted(block_ranks, ranks, side="right") - 1
        positions = blocks * BLOCK_BITS
        for block in np.unique(blocks):
            in_block = blocks == block
            positions[in_block] += np.flatnonzero(self._block(plane, block) == bit)[
                ranks[in_block] - block_ranks[block]
            ]
        return positions

    def _block(self, plane: int, block: int) -> np.ndarray:
        start, stop = self._block_offsets[plane * self._blocks + block :][:2]
        packed = np.frombuffer(
            self._decompressor.decompress(self._file.read_at(stop - start, start)),
            np.uint8,
        )
        return np.unpackbits(
            packed, count=min(BLOCK_BITS, self.size - block * BLOCK_BITS)
        ).view(bool)
