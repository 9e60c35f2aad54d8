"""Quality filtering: two heuristic rules, then a calibrated classifier over hashed word and character n-grams.

Texts are scored in full, in Arrow batches and without a shuffle. Only the bounded training sample is ever gathered
into a single partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    expand_ranges,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    mix_hash64,
    window_hashes,
)
from skyledger.llm.columns import add_text_metrics, select_id_and_text
from skyledger.llm.execution import Batches, map_batches, iter_rows, iter_text_slices
from skyledger.llm.logistic import Example, fit_calibration, fit_logistic, sigmoid
from skyledger.llm.words import TokenizedTexts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

WORD_NGRAM_SIZES = (1, 2)
CHAR_NGRAM_SIZES = (2, 3)
# Each n-gram type gets its own range of this many hash buckets.
NUM_HASH_BUCKETS = 1 << 16
NUM_FEATURES = NUM_HASH_BUCKETS * (len(WORD_NGRAM_SIZES) + len(CHAR_NGRAM_SIZES))

_CALIBRATION_STRIDE = 5
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_probability double"
)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression over relative frequencies of hashed n-grams, with calibration folded into the weights."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
        logits = np.full(len(texts), self.intercept)
        for indices, offsets in _ngram_feature_indices(texts, words):
            logits += row_sums(self.weights[indices], offsets, np.float64) / np.maximum(
                np.diff(offsets), 1
            )
        return sigmoid(logits)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = 5000, seed: int = 0
) -> QualityModel:
    """Fit a logistic regression on at most `max_rows` labelled documents, sampled by a seeded hash of their ids.

    `labels` has `doc_id` and `quality` (1 good, 0 bad). The weights are fitted on 80% of the sample, and the other
    20% is held out for calibration. Documents that fail the heuristic rules are rejected regardless of their
    probability, so they are excluded from training. Null ids, null labels and ids with conflicting labels are
    dropped; an id with several texts uses the lexicographically smallest. With no examples every probability is
    0.5, and with a single class it is close to that class's label.
    """
    docs = select_id_and_text(docs)
    label = F.col("quality").cast("int")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .where("label IN (0, 1)")
    )
    candidates = valid_labels.join(docs, "doc_id", "left_semi").withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id")
    )
    sample = docs.join(
        F.broadcast(candidates.orderBy("draw", "doc_id").limit(max_rows)), "doc_id"
    )
    sample = sample.groupBy("draw", "doc_id", "label").agg(F.min("text").alias("text"))
    examples = map_batches(
        sample, _build_examples, "draw long, label double, slots binary, shares binary"
    )
    # The sample is bounded by `max_rows`, so a single task can train on it. Only the weights reach the driver.
    fitted = map_batches(
        examples.repartition(1),
        _fit_calibrated_weights,
        "weights binary, intercept double",
    ).first()
    if fitted is None:
        return QualityModel(np.zeros(NUM_FEATURES, np.float32), 0.0)
    return QualityModel(np.frombuffer(fitted.weights, np.float32), fitted.intercept)


def score_quality(
    docs: DataFrame, model: QualityModel, *, min_probability: float = 0.5
) -> DataFrame:
    """Add `text` metrics, a `quality_probability` and a `kept` flag to every row.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols` (characters in `SYMBOLS`),
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words covered by a trigram
    that occurs more than once in the text). `base_failed` flags texts with fewer than 50 words or more than half of
    their words repeated. Other texts are kept if their probability is at least `min_probability`.

    A null text is treated as empty and fails. Rows are scored independently, regardless of ids or other columns.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> dict[str, np.ndarray]:
        words = TokenizedTexts.of(texts)
        metrics = _compute_text_metrics(texts, words)
        probabilities = broadcast_model.value.probabilities(texts, words)
        is_kept = ~metrics["base_failed"] & (probabilities >= min_probability)
        return metrics | {"kept": is_kept, "quality_probability": probabilities}

    return add_text_metrics(docs, score_texts, _RESULT_SCHEMA)


def _compute_text_metrics(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    data, offsets = get_byte_buffers(texts)
    repeat_counts = _count_repeated_words(words)
    return {
        "n_words": words.counts,
        "word_chars": row_sums(
            pc.utf8_length(words.distinct).to_numpy()[words.codes], words.offsets
        ),
        "n_symbols": row_sums(_IS_SYMBOL[data], offsets),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": repeat_counts,
        "base_failed": (words.counts < MIN_WORDS)
        | (100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    offsets = line_lists.offsets.to_numpy()
    codes = lines.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    is_duplicate = pd.Index(
        offsets_to_row_indices(offsets) * len(lines.dictionary) + codes
    ).duplicated()
    return row_sums(is_duplicate & has_word[codes], offsets)


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    hashes, offsets = window_hashes(
        mix_hash64(words.codes), words.offsets, REPEAT_WINDOW
    )
    is_repeat = pd.Index(
        hashes ^ mix_hash64(offsets_to_row_indices(offsets), seed=1)
    ).duplicated(keep=False)
    starts = expand_ranges(words.offsets[:-1], np.diff(offsets))[is_repeat]
    is_covered = np.zeros(len(words.codes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[starts + shift] = True
    return row_sums(is_covered, words.offsets)


def _ngram_feature_indices(
    texts: pa.Array, words: TokenizedTexts
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the feature index of every occurrence and the per-text offsets into them."""
    code_points = np.frombuffer(
        get_byte_buffers(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_inputs = words.hashes(), words.offsets
    char_inputs = mix_hash64(code_points), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )
    ngram_specs = [(*word_inputs, n) for n in WORD_NGRAM_SIZES] + [
        (*char_inputs, n) for n in CHAR_NGRAM_SIZES
    ]
    for spec_index, spec in enumerate(ngram_specs):
        hashes, offsets = window_hashes(*spec)
        yield (
            hashes.view(np.int64) & (NUM_HASH_BUCKETS - 1)
        ) + spec_index * NUM_HASH_BUCKETS, offsets


def _build_examples(batches: Batches) -> Batches:
    """Yield sparse feature vectors for the rows that pass the heuristic rules."""
    for rows, texts in iter_text_slices(batches):
        words = TokenizedTexts.of(texts)
        keys = []
        frequencies = []
        for indices, offsets in _ngram_feature_indices(texts, words):
            unique_keys, counts = np.unique(
                offsets_to_row_indices(offsets) * NUM_FEATURES + indices,
                return_counts=True,
            )
            keys.append(unique_keys)
            frequencies.append(counts / np.diff(offsets)[unique_keys // NUM_FEATURES])
        order = np.argsort(keys := np.concatenate(keys), kind="stable")
        row_indices, indices = np.divmod(keys[order], NUM_FEATURES)
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        columns = {
            "draw": rows["draw"],
            "label": rows["label"],
            "slots": to_binary_array(indices.astype(np.int32), offsets),
            "shares": to_binary_array(
                np.concatenate(frequencies)[order].astype(np.float32), offsets
            ),
        }
        yield pa.record_batch(columns).filter(
            ~_compute_text_metrics(texts, words)["base_failed"]
        )


def _fit_calibrated_weights(batches: Batches) -> Batches:
    """Yield a single row with the calibrated weights. The result does not depend on input order."""
    examples = [
        Example(
            np.frombuffer(row["slots"], np.int32),
            np.frombuffer(row["shares"], np.float32),
            row["label"],
        )
        for row in sorted(iter_rows(batches), key=itemgetter("draw"))
    ]
    holdout = examples[::_CALIBRATION_STRIDE]
    del examples[::_CALIBRATION_STRIDE]
    weights = fit_logistic(examples, NUM_FEATURES)
    logits = np.array([weights[example.slots] @ example.values for example in holdout])
    slope, intercept = fit_calibration(
        logits, np.array([example.label for example in holdout])
    )
    calibrated_weights = (slope * weights).astype(np.float32)
    yield pa.record_batch(
        {"weights": [calibrated_weights.tobytes()], "intercept": [float(intercept)]}
    )
