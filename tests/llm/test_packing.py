from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from skyledger.llm.packing_plan import pack_best_fit, plan_sequences
from skyledger.llm.tokens import TOKEN_ID, vocabulary_path
from tests.helpers import collect_multiset, frame
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text


def count_sequences(patterns) -> int:
    return sum(pattern.sequences for pattern in patterns)


def assert_contiguous_packing(packed_df, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 6) | st.integers(1, 10**12)))
def test_plan_assigns_every_piece_exactly_once(counts):
    assigned_counts = Counter()
    for runs, n_sequences in plan_sequences(counts, 40):
        assert (
            n_sequences > 0
            and sum(length * n_pieces for length, n_pieces in runs) <= 40
        )
        for length, n_pieces in runs:
            assigned_counts[length] += n_pieces * n_sequences
    assert assigned_counts == counts


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_histogram_best_fit_matches_naive_best_fit(lengths):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=30,
        )
        if remaining < 30:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)
    assert count_sequences(pack_best_fit(Counter(lengths), 30)) == len(
        remaining_capacities
    )


def test_exact_fit_plan_uses_fewer_sequences_than_best_fit():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        count_sequences(plan_sequences(counts, 100)),
        count_sequences(pack_best_fit(counts, 100)),
    ) == (900, 1100)


def test_plan_for_large_corpus_is_compact_and_near_optimal():
    lengths = np.arange(1, 4097)
    counts = (1e11 * np.exp(-((np.log(lengths) - 6.5) ** 2) / 2) / lengths).astype(
        int
    ) + 1
    plan = plan_sequences(dict(zip(lengths.tolist(), counts.tolist())), 4096)
    assert len(plan) < 3 * 4096
    assert count_sequences(plan) <= 1.0001 * (lengths @ counts) / 4096


def test_packing_preserves_document_token_ids(spark):
    rng = Random(1)
    path = vocabulary_path("word_bpe_49k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        "a " * 63,
        *[generate_text(rng, rng.randint(1, 40)) for _ in range(80)],
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], TOKEN_ID
        )
        expected.update(
            (doc_id, start // 64, start, token_ids[start : start + 64].tobytes())
            for start in range(0, len(token_ids), 64)
        )

    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, rows), path, capacity=64, end_id=1),
        capacity=64,
    ).cache()
    assert (
        collect_multiset(packed_df, "doc_id", "piece", "start", "token_ids") == expected
    )
    assert_contiguous_packing(packed_df, 64)
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.token_ids)
        for row in packed_df.collect()
    )


def test_handles_skewed_lengths_and_column_name_collisions(spark, many_partitions):
    pieces_df = spark.range(3000, numPartitions=7).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50 + 1).alias("length"),
        *[F.col("id").alias(name) for name in ("rank", "number", "offset")],
    )
    packed_df = pack_pieces(pieces_df, capacity=50)
    assert_contiguous_packing(packed_df, 50)
    assert collect_multiset(packed_df, "length", "rank", "number") == collect_multiset(
        pieces_df, "length", "rank", "number"
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(frame(spark, "length long"), capacity=8).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(frame(spark, "length long", (None,), (0,), (9,), (8,)), capacity=8)
