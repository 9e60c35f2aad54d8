"""Exact top-k inner product search over integer vectors, using vector-approximation files.

An index is a directory with shard files under `shards` (see `va_file`) and a Parquet table, `manifest`. Each task
searches a group of shards for one block of queries and emits at most k rows per query and shard. Neither side is
broadcast.

Input rows are (`vec_id`, `vector`); rows with a null in either are dropped, and other columns are ignored. Shorter
vectors, including empty ones, are zero-padded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.blobs import create_file, new_file_name, open_file
from skyledger.llm.execution import (
    Batches,
    split_ranges_by_size,
    batch_by_size,
    map_batches,
    stage,
)
from skyledger.llm.va_file import Shard, write_shard
from skyledger.sources.files import StorageDirectory

_SHARDS_PER_TASK = 32


def quantize_embedding(embedding: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x). Return null if the vector is null or has a null or non-finite value."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(scale * x.cast("double")))
    )


@dataclass(frozen=True)
class VectorIndex:
    spark: SparkSession
    location: str

    @classmethod
    def write(
        cls, vectors: DataFrame, location: str, *, shard_components: int = 1 << 20
    ) -> VectorIndex:
        """Index every row, including duplicates, without a shuffle. Raises `FileExistsError` if the index exists."""
        index_dir = StorageDirectory(vectors.sparkSession, location)
        if index_dir.has("manifest"):
            raise FileExistsError(location)
        shard_dir = f"{index_dir.qualified()}/shards"

        def write_shards(batches: Batches) -> Batches:
            slices = (
                batch.slice(start, stop - start)
                for batch in batches
                for start, stop in split_ranges_by_size(_sizes(batch), shard_components)
            )
            for shard_index, parts in enumerate(
                batch_by_size(
                    slices, lambda part: _sizes(part).sum(), shard_components // 2
                )
            ):
                rows = pa.concat_batches(parts)
                with create_file(
                    shard_dir, file_name := new_file_name(shard_index, "va")
                ) as out:
                    write_shard(
                        out, rows["vec_id"].to_numpy(), _to_matrix(rows["vector"])
                    )
                yield pa.record_batch(
                    {"file": [file_name], "n_vectors": [rows.num_rows]}
                )

        stage(
            map_batches(
                _filter_valid_vectors(vectors),
                write_shards,
                "file string, n_vectors long",
            ),
            f"{location}/manifest",
        )
        return cls(vectors.sparkSession, location)

    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/manifest")

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        skip_own: bool = False,
        block_queries: int = 512,
    ) -> DataFrame:
        """Return up to k highest-scoring matches per query: `query_id`, `rank` (1-based), `vec_id` and `score`.

        Ties are broken by ascending `vec_id`. `skip_own` excludes rows with the same id as the query. Queries are
        deduplicated by id, keeping the lexicographically greatest vector. The result is empty if there are no
        queries or the index is empty.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        shard_dir = f"{StorageDirectory(self.spark, self.location).qualified()}/shards"
        manifest = self.manifest()

        def search_shards(batches: Batches) -> Batches:
            for batch in batches:
                for file_names, query_block in zip(
                    batch["files"].to_pylist(), batch["queries"]
                ):
                    ids, vectors = query_block.values.flatten()
                    for file_name in file_names:
                        with open_file(shard_dir, file_name) as file:
                            matches = Shard(file).search(
                                ids.to_numpy(),
                                _to_matrix(vectors),
                                k,
                                skip_own=skip_own,
                            )
                        yield pa.record_batch(matches)

        queries = stage(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
        n_blocks = queries.count() // block_queries + 1
        parallelism = self.spark.sparkContext.defaultParallelism
        n_groups = max(
            manifest.count() // _SHARDS_PER_TASK, 2 * parallelism // n_blocks, 1
        )
        query_blocks = queries.groupBy(
            F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block")
        )
        query_blocks = query_blocks.agg(
            F.collect_list(F.struct("vec_id", "vector")).alias("queries")
        )
        shard_groups = manifest.groupBy(
            F.pmod(F.xxhash64("file"), F.lit(n_groups)).alias("group")
        )
        shard_groups = shard_groups.agg(F.collect_list("file").alias("files"))

        # Tasks are compute-heavy but have little input, so set the partition count explicitly, not by data size.
        tasks = self.spark.range(n_blocks * n_groups)
        tasks = tasks.selectExpr(
            f"id DIV {n_groups} AS block", f"id % {n_groups} AS group"
        )
        tasks = tasks.join(shard_groups, "group").join(query_blocks, "block")
        tasks = tasks.repartition(min(n_blocks * n_groups, 64 * parallelism))
        candidates = map_batches(
            tasks, search_shards, "query_id long, vec_id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_vectors.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )


def _sizes(batch: pa.RecordBatch) -> np.ndarray:
    return np.maximum(batch["vector"].value_lengths().to_numpy(), 1)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    if np.square(matrix, dtype=np.float64).sum(axis=1).max() >= 2.0**63:
        raise OverflowError(
            "A vector is so long that its scores may not fit into 64 bits; use a smaller scale"
        )
    return matrix
