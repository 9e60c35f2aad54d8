from collections import Counter
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.va_file import Shard, write_shard
from skyledger.llm.vector_search import VectorIndex, quantize_embedding
from tests.helpers import collect_multiset, frame

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, rows, k: int) -> Counter:
    neighbors = Counter()
    for query_id, query in queries:
        ranked = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbors.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )
    return neighbors


def test_search_matches_brute_force(spark, tmp_path, many_partitions):
    rng = np.random.default_rng(1)
    vectors = [
        *rng.integers(-9, 10, (600, 6)).tolist(),
        *[[9, 9, 9, 9, 9, 9]] * 300,
        [0] * 6,
        [],
        [5],
        [1] * 9,
    ]
    rows = [
        *zip(rng.permutation(len(vectors)).tolist(), vectors),
        (1000, [2**30, -(2**30) + 1]),
    ]
    queries = [*rows[:-5:25], *rows[-5:]]
    rows = [*rows, rows[3]]
    invalid_rows = [(None, [99] * 6), (2000, None), (2001, [99, None])]
    vectors_df = (
        frame(spark, VECTORS_SCHEMA, *rows, *invalid_rows)
        .repartition(3)
        .withColumn("score", F.lit("mine"))
    )
    index = VectorIndex.write(vectors_df, str(tmp_path), shard_components=800)
    result_df = index.search(
        frame(spark, VECTORS_SCHEMA, *queries, queries[0], *invalid_rows),
        10,
        skip_own=True,
        block_queries=16,
    )
    assert index.manifest().agg(F.sum("n_vectors")).first()[0] == len(rows)
    assert collect_multiset(result_df) == brute_force_top_k(queries, rows, 10)


def test_search_prunes_most_exact_vector_reads():
    vectors = np.random.default_rng(2).normal(0, 128, (10_000, 64)).astype(np.int64)
    write_shard(sink := pa.BufferOutputStream(), np.arange(len(vectors)), vectors)
    shard = Shard(pa.BufferReader(sink.getvalue()))
    neighbors = shard.search(np.arange(20), vectors[:20], 10, skip_own=False)
    assert (
        neighbors["score"].reshape(20, 10)
        == -np.sort(-vectors[:20] @ vectors.T)[:, :10]
    ).all()
    assert shard.vectors_read < 0.02 * 20 * len(vectors)


def test_quantization_floors_components_and_nulls_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.0001, 0.0009],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    embeddings_df = frame(
        spark, "embedding array<float>", *[(embedding,) for embedding in embeddings]
    )
    quantized = [
        row[0]
        for row in embeddings_df.select(
            quantize_embedding(F.col("embedding"), 1024)
        ).collect()
    ]
    assert quantized == [[512, -1, 0], [], None, None, None, None]


def test_search_with_fewer_than_k_candidates(spark, tmp_path):
    vectors_df = frame(spark, VECTORS_SCHEMA, (1, [1]), (2, [-3]))
    empty_df = frame(spark, VECTORS_SCHEMA)
    index = VectorIndex.write(vectors_df, f"{tmp_path}/two")
    assert set(collect_multiset(index.search(vectors_df, 10, skip_own=True))) == {
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    }
    assert index.search(empty_df, 10).isEmpty()
    assert (
        VectorIndex.write(empty_df, f"{tmp_path}/none").search(vectors_df, 10).isEmpty()
    )
    with pytest.raises(FileExistsError):
        VectorIndex.write(vectors_df, f"{tmp_path}/two")
