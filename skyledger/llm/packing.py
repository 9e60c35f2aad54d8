"""Pack documents into fixed-length training sequences without splitting any document that fits in one.

Only the histogram of piece lengths is collected to the driver. `packing_plan` turns it into packing patterns, and
each piece is assigned a slot by its rank among pieces of the same length. The packing is therefore global,
regardless of how the input is partitioned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from skyledger.llm.columns import (
    select_id_and_text,
    restore_passthrough_columns,
    encode_passthrough_columns,
)
from skyledger.llm.execution import Batches, map_batches, stage, iter_text_slices
from skyledger.llm.packing_plan import PackingPattern, plan_sequences
from skyledger.llm.prefix_sums import with_prefix_sum
from skyledger.llm.tokens import ENCODE_BYTES, broadcast_encoder

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)
# monotonically_increasing_id() stores the partition id above this many low-order bits.
_PARTITION_ID_SHIFT = 33


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row's text, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `token_ids`
    (little-endian 32-bit). A null or empty text produces one piece containing only `end_id`. Rows are processed
    independently, so duplicate rows produce duplicate pieces and null ids stay null. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def split_batches(batches: Batches) -> Batches:
        for rows, texts in iter_text_slices(batches, ENCODE_BYTES):
            token_ids, offsets = get_encoder().encode(texts, end_id)
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            row_indices = offsets_to_row_indices(piece_offsets)
            piece_indices = np.arange(len(row_indices)) - piece_offsets[row_indices]
            bounds = np.append(
                offsets[row_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "token_ids": to_binary_array(token_ids, bounds),
                }
            )

    return map_batches(
        select_id_and_text(docs),
        split_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_pieces(pieces: DataFrame, *, capacity: int) -> DataFrame:
    """Assign each piece a dense, zero-based `sequence_id` and a gapless `offset` in that sequence, based on `length`.

    Pieces of equal length are interchangeable and are assigned in storage order. Other columns are passed through.
    Empty input gives empty output. Raises ValueError if a length is null or not between 1 and `capacity`.
    """
    pieces = stage(
        encode_passthrough_columns(
            pieces,
            length=F.col("length").cast("long"),
            number=F.monotonically_increasing_id(),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    # Each planning step nearly exhausts one length, so the slot count is bounded by `capacity`, not by corpus size.
    patterns = plan_sequences(counts, capacity)
    slots = pa.Table.from_pylist(
        [*_iter_slots(patterns)], pa.schema(dict.fromkeys(_SLOT_COLUMNS, "int64"))
    )
    slots = F.broadcast(pieces.sparkSession.createDataFrame(slots))
    partition_id = F.shiftright("number", _PARTITION_ID_SHIFT)
    ranked = with_prefix_sum(
        pieces, "rank", F.lit(1), keys=["length"], bucket=partition_id, order=["number"]
    )
    assigned = ranked.join(slots, "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return restore_passthrough_columns(
        assigned,
        sequence_id=F.expr("first_sequence + (rank - first_rank) DIV each"),
        offset=F.expr("first_offset + (rank - first_rank) % each * length"),
    )


def _iter_slots(patterns: Sequence[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield, for each run of each pattern, its range of piece ranks and the sequence and offset of its first piece."""
    next_rank, sequence_id = Counter(), 0
    for runs, n_sequences in patterns:
        offset = 0
        for length, per_sequence in runs:
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + per_sequence * n_sequences,
            )
            yield dict(
                zip(
                    _SLOT_COLUMNS,
                    (
                        length,
                        first_rank,
                        next_rank[length],
                        per_sequence,
                        sequence_id,
                        offset,
                    ),
                )
            )
            offset += length * per_sequence
        sequence_id += n_sequences


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.aggregate(
            "pieces.token_ids",
            F.lit(b""),
            lambda acc, piece_tokens: F.concat(acc, piece_tokens),
        ).alias("token_ids"),
    )
