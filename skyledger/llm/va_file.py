"""Vector shard file format: a vector-approximation file (Weber, Schek and Blott, 1998) plus the exact vectors.

Each dimension is quantized into equal-frequency cells over the shard's vectors, and a vector is approximated by its
cell indices. With the negated inner product as the distance, the cells give lower and upper bounds on a vector's
distance from a query. A search scans the approximations, then reads exact vectors in ascending order of lower bound,
and stops when the next lower bound exceeds the k-th best distance so far.

    exact vectors (row-major) | approximations (NumPy .npz) | size of the approximations (8 bytes, little-endian)
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa

CELL_BITS = 6

_PAGE_BYTES = 4096
_BOUNDS_PER_BATCH = 1 << 20
# Bounds are widened by this fraction of the maximum possible score to allow for floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9


def write_shard(out: pa.NativeFile, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Write a matrix of integer vectors, one row per id."""
    sorted_by_dim = np.sort(vectors, axis=0).T
    lows = sorted_by_dim[:, np.arange(1 << CELL_BITS) * len(ids) >> CELL_BITS]
    cells = np.zeros(vectors.shape, np.uint8)
    highs = lows.copy()
    for dimension, cell_edges in enumerate(lows):
        cells[:, dimension] = (
            np.searchsorted(cell_edges, vectors[:, dimension], side="right") - 1
        )
        np.maximum.at(highs[dimension], cells[:, dimension], vectors[:, dimension])

    downcast = vectors.astype(
        np.min_scalar_type(-int(np.abs(vectors).max()) - 1).newbyteorder("<")
    )
    planes = np.array([np.packbits(cells & (1 << bit)) for bit in range(CELL_BITS)])
    approximations = io.BytesIO()
    np.savez(
        approximations,
        ids=ids,
        planes=planes,
        lows=lows.astype(downcast.dtype),
        highs=highs.astype(downcast.dtype),
    )
    out.write(downcast.tobytes())
    out.write(
        approximations.getvalue() + len(approximations.getvalue()).to_bytes(8, "little")
    )


class Shard:
    """Reader for a shard file. Approximations are held in memory; exact vectors are loaded lazily, page by page."""

    def __init__(self, file: pa.NativeFile):
        npz_size = int.from_bytes(file.read_at(8, file.size() - 8), "little")
        approximations = np.load(
            io.BytesIO(file.read_at(npz_size, file.size() - 8 - npz_size))
        )
        self._file = file
        self.ids = approximations["ids"]
        self.vectors_read = 0
        lows = approximations["lows"].astype(np.float64)
        highs = approximations["highs"].astype(np.float64)
        shape = len(self.ids), len(lows)
        planes = np.unpackbits(
            approximations["planes"], axis=1, count=shape[0] * shape[1]
        )
        cells = np.arange(shape[1]), sum(
            plane << bit for bit, plane in enumerate(planes)
        ).reshape(shape)
        self._centres = ((highs + lows) / 2)[cells]
        self._radii = ((highs - lows) / 2)[cells]
        self._radii += _ROUNDING_TOLERANCE * np.maximum(
            np.abs(lows), np.abs(highs)
        ).max(axis=1)
        self._vectors = np.zeros(shape, approximations["lows"].dtype)
        self._page_rows = max(_PAGE_BYTES // self._vectors[0].nbytes, 1)
        self._is_loaded = np.zeros(len(self.ids) // self._page_rows + 1, bool)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, *, skip_own: bool
    ) -> dict[str, np.ndarray]:
        """Return each query's top k rows in this shard. `skip_own` excludes rows with the same id as the query."""
        n_dims = self._vectors.shape[1]
        queries = np.pad(
            queries[:, :n_dims], [(0, 0), (0, max(n_dims - queries.shape[1], 0))]
        )
        batch_size = _BOUNDS_PER_BATCH // len(self.ids) + 1
        results = []
        for start in range(0, len(queries), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            batch = queries[start : start + batch_size]
            midpoints = -batch @ self._centres.T
            margins = np.abs(batch) @ self._radii.T
            if skip_own:
                midpoints[batch_ids[:, None] == self.ids] = np.inf
            results += map(
                self._nearest,
                batch,
                midpoints - margins,
                midpoints + margins,
                [k] * len(batch),
            )
        rows, distances = zip(*results)
        return {
            "query_id": np.repeat(query_ids, [len(query_rows) for query_rows in rows]),
            "vec_id": self.ids[np.concatenate(rows)],
            "score": -np.concatenate(distances),
        }

    def _nearest(
        self, query: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the k nearest rows and their distances, given per-row bounds. The read size doubles each iteration."""
        kth = min(k, len(upper)) - 1
        candidates = np.flatnonzero(
            lower <= min(np.partition(upper, kth)[kth], np.finfo(float).max)
        )
        candidates = candidates[np.argsort(lower[candidates])]
        rows = candidates[:0]
        distances = np.zeros(0, np.int64)
        read_size = k
        while len(candidates) and (
            len(rows) < k or lower[candidates[0]] <= distances[-1]
        ):
            rows = np.concatenate([rows, candidates[:read_size]])
            distances = np.concatenate(
                [distances, -(self._exact(candidates[:read_size]) @ query)]
            )
            top_k = np.lexsort([self.ids[rows], distances])[:k]
            rows = rows[top_k]
            distances = distances[top_k]
            candidates = candidates[read_size:]
            read_size = 2 * read_size
        return rows, distances

    def _exact(self, rows: np.ndarray) -> np.ndarray:
        pages = rows // self._page_rows
        for page in set(pages[~self._is_loaded[pages]].tolist()):
            page_view = self._vectors[page * self._page_rows :][: self._page_rows]
            data = self._file.read_at(
                page_view.nbytes, page * self._page_rows * page_view[0].nbytes
            )
            page_view[:], self._is_loaded[page] = (
                np.frombuffer(data, page_view.dtype).reshape(page_view.shape),
                True,
            )
        self.vectors_read += len(rows)
        return self._vectors[rows]
