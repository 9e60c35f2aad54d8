"""Storage for a tokenized corpus in compressed shard files that can be searched without decompression.

A store is a directory with shard files under `shards` (see `wavelet`) and a Parquet table, `manifest`, that records
each file's `start` offset in the corpus and its `n_tokens`. Every operation is a Spark job over the manifest's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.arrays import to_binary_array, lengths_to_offsets
from skyledger.llm.blobs import create_file, new_file_name, open_file
from skyledger.llm.columns import select_id_and_text
from skyledger.llm.execution import (
    Batches,
    batch_by_size,
    map_batches,
    iter_rows,
    stage,
    iter_text_slices,
)
from skyledger.llm.prefix_sums import with_prefix_sum
from skyledger.llm.tokens import ENCODE_BYTES, broadcast_encoder
from skyledger.llm.wavelet import Shard, write_shard
from skyledger.sources.files import StorageDirectory

_SHARDS_PER_TASK = 32
# Positions are matched to shards with an equi-join on range buckets of 2**20 tokens.
_RANGE_BUCKET_BITS = 20


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    location: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        location: str,
        tokenizer_path: str,
        *,
        end_id: int,
        shard_tokens: int = 1 << 21,
    ) -> TokenStore:
        """Tokenize each row's full text, append `end_id`, and store the token ids in ascending `doc_id` order.

        A shard is closed once it reaches `shard_tokens` tokens; documents are never split across shards. A null or
        empty text is stored as just the end id. Null ids sort first. Rows with duplicate ids are all stored, ordered
        by a hash of the text. Other columns are ignored, and empty input produces an empty store. Raises
        `FileExistsError` if the store already exists.
        """
        store_dir = StorageDirectory(docs.sparkSession, location)
        if store_dir.has("manifest"):
            raise FileExistsError(location)
        shard_dir = f"{store_dir.qualified()}/shards"
        get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

        def write_shards(batches: Batches) -> Batches:
            slices = iter_text_slices(batches, ENCODE_BYTES)
            encoded = (
                (*get_encoder().encode(texts, end_id), rows["doc_id"])
                for rows, texts in slices
            )
            for shard_index, parts in enumerate(
                batch_by_size(encoded, lambda part: len(part[0]), shard_tokens)
            ):
                token_ids, offsets, doc_ids = zip(*parts)
                offsets = lengths_to_offsets(
                    np.concatenate([np.diff(part_offsets) for part_offsets in offsets])
                )
                with create_file(
                    shard_dir, file_name := new_file_name(shard_index, "wavelet")
                ) as out:
                    write_shard(
                        out,
                        np.concatenate(token_ids),
                        pa.concat_arrays(doc_ids),
                        offsets,
                    )
                yield pa.record_batch(
                    {
                        "file": [file_name],
                        "n_documents": [len(offsets) - 1],
                        "n_tokens": offsets[-1:],
                    }
                )

        # The text hash acts as a salt, spreading null or otherwise skewed ids across partitions.
        sort_keys = [F.col("doc_id"), F.xxhash64("text")]
        sorted_docs = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        files = map_batches(
            sorted_docs, write_shards, "file string, n_documents long, n_tokens long"
        )
        files = stage(files.withColumn("task", F.spark_partition_id()))
        task_bucket = F.shiftright("task", 8)
        manifest = with_prefix_sum(
            files,
            "start",
            F.col("n_tokens"),
            keys=[],
            bucket=task_bucket,
            order=["file"],
        )
        stage(manifest.drop("task"), f"{location}/manifest")
        return cls(docs.sparkSession, location)

    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` in the corpus, `n_tokens` and `token_ids` (little-endian 32-bit)."""

        def decode_documents(shard: Shard, shard_start: int) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.doc_offsets[:-1],
                "n_tokens": np.diff(shard.doc_offsets),
                "token_ids": to_binary_array(shard.tokens(), shard.doc_offsets),
            }

        return self._each_shard(
            decode_documents, "doc_id long, start long, n_tokens long, token_ids binary"
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return `n_occurrences` for each `token_id`, using two rank queries per bit plane and shard."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: Shard, _: int) -> dict:
            return {
                "token_id": unique_ids,
                "found": np.array(
                    [shard.count(token) for token in unique_ids], np.int64
                ),
            }

        shard_counts = self._each_shard(count_tokens, "token_id long, found long")
        return shard_counts.groupBy("token_id").agg(
            F.sum("found").alias("n_occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each `position` of a token in the corpus, with the `doc_id` and the `offset` within that document."""

        def find_occurrences(shard: Shard, shard_start: int) -> dict:
            positions = shard.occurrences(token_id)
            doc_indices = (
                np.searchsorted(shard.doc_offsets, positions, side="right") - 1
            )
            return {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.doc_offsets[doc_indices],
            }

        return self._each_shard(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the `token_id` at each distinct `position`. Null and out-of-range positions are dropped."""
        shard_dir = self._shard_folder()

        def lookup_tokens(batches: Batches) -> Batches:
            for (file_name, shard_start), rows in groupby(
                iter_rows(batches), itemgetter("file", "start")
            ):
                corpus_positions = np.fromiter(
                    (row["position"] for row in rows), np.int64
                )
                with open_file(shard_dir, file_name) as file:
                    tokens = Shard(file).access(corpus_positions - shard_start)
                yield pa.record_batch(
                    {"position": corpus_positions, "token_id": tokens.astype(np.int64)}
                )

        first_pos = F.col("start")
        last_pos = F.col("start") + F.col("n_tokens") - 1
        buckets = F.sequence(
            F.shiftright(first_pos, _RANGE_BUCKET_BITS),
            F.shiftright(last_pos, _RANGE_BUCKET_BITS),
        )
        requested = positions.select(F.col("position").cast("long")).distinct()
        requested = requested.withColumn(
            "stretch", F.shiftright("position", _RANGE_BUCKET_BITS)
        )
        matched = requested.join(
            self.manifest().withColumn("stretch", F.explode(buckets)), "stretch"
        )
        matched = matched.filter(F.col("position").between(first_pos, last_pos)).select(
            "file", "start", "position"
        )
        by_file = matched.repartition("file").sortWithinPartitions("file")
        return map_batches(by_file, lookup_tokens, "position long, token_id long")

    def _shard_folder(self) -> str:
        return f"{StorageDirectory(self.spark, self.location).qualified()}/shards"

    def _each_shard(
        self, read_fn: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        shard_dir = self._shard_folder()
        manifest = self.manifest()

        def read_shards(batches: Batches) -> Batches:
            for row in iter_rows(batches):
                with open_file(shard_dir, row["file"]) as file:
                    yield pa.record_batch(read_fn(Shard(file), row["start"]))

        n_partitions = max(
            manifest.count() // _SHARDS_PER_TASK,
            2 * self.spark.sparkContext.defaultParallelism,
        )
        return map_batches(manifest.repartition(n_partitions), read_shards, schema)
