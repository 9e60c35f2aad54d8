"""Document scoring by masked pseudo-likelihood (Salazar, Liang, Nguyen and Kirchhoff, 2020).

A document's score is the sum of the log-probabilities of its words, each given its left and right context. The
vocabulary is built from the whole corpus, and the network (`window_network`) is trained on every document: each task
trains a replica on its partition, and the parameters are averaged after each round.

The network predicts frequent words directly and rare words by class. A rare word's count determines its share of the
class probability. These counts grow with the corpus, so they are kept in a table and joined to the texts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import to_binary_array, lengths_to_offsets, row_sums
from skyledger.llm.columns import (
    select_id_and_text,
    restore_passthrough_columns,
    encode_passthrough_columns,
)
from skyledger.llm.execution import (
    Batches,
    map_batches,
    iter_rows,
    stage,
    iter_text_slices,
)
from skyledger.llm.window_network import (
    BOUNDARY_ID,
    VOCAB_SIZE,
    AdaGradTrainer,
    WindowNetwork,
    build_context_windows,
)
from skyledger.llm.words import TokenizedTexts, hash_strings
from skyledger.operators.lookups import lookup_join

_NUM_RARE_CLASSES = 4096
_FIRST_RARE_CLASS_ID = BOUNDARY_ID - _NUM_RARE_CLASSES
_PARAMETERS_PER_ROW = 1024
_TEXT_HASH_COLUMNS = ["hash_high", "hash_low"]


@dataclass(frozen=True)
class WordClassModel:
    """Model state broadcast to every task. Frequent words have their own ids; the rest are hashed into classes."""

    known_words: pd.Index
    log_class_totals: np.ndarray
    network: WindowNetwork

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        vocab_ids = self.known_words.get_indexer(hashes)
        return np.where(
            vocab_ids >= 0, vocab_ids, _FIRST_RARE_CLASS_ID + hashes % _NUM_RARE_CLASSES
        )

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each word, assuming a count of 1 for rare words."""
        return (
            self.network.log_probabilities(build_context_windows(ids, offsets), ids)
            - self.log_class_totals[ids]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Class-based language model that splits a class's probability among its words in proportion to their counts.

    Each class reserves a count of 1 for an unseen word. `rare_words` contains the hash (`word`) and `log_count` of
    every rare word that occurs more than once in the corpus.
    """

    classes: WordClassModel
    rare_words: DataFrame

    @property
    def network(self) -> WindowNetwork:
        return self.classes.network

    def log_probabilities(self, words: TokenizedTexts) -> np.ndarray:
        """Return the log-probability of each word in a local batch of texts. Each call queries `rare_words`."""
        hashes = _distinct_word_hashes(words)
        lookup_keys = self.rare_words.sparkSession.createDataFrame(
            pa.table({"word": hashes})
        )
        log_count_by_word = dict(
            self.rare_words.join(
                F.broadcast(lookup_keys), "word", "left_semi"
            ).collect()
        )
        log_counts = np.array(
            [log_count_by_word.get(word, 0) for word in hashes.tolist()], np.float32
        )
        ids = self.classes.ids_of(hashes)[words.codes]
        return (
            self.classes.log_probabilities(ids, words.offsets) + log_counts[words.codes]
        )


def train_language_model(
    docs: DataFrame,
    *,
    epochs: int = 1,
    rounds: int = 3,
    mask_rate: float = 1.0,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> LanguageModel:
    """Build the vocabulary, then train for `epochs` epochs, averaging parameters `rounds` times per epoch.

    Each epoch predicts every word from its context; a `mask_rate` below 1 randomly samples that fraction of the
    windows. Training is deterministic for a given seed and partitioning. Null texts are treated as empty, duplicate
    rows are counted each time, and a corpus with no words gives a uniform distribution over ids.
    """
    docs = select_id_and_text(docs)
    model, rare_words = _build_vocabulary(docs, seed)
    for step in range(epochs * rounds):
        epoch, round_index = divmod(step, rounds)
        # Each document is assigned to exactly one round per epoch.
        in_round = (
            F.pmod(F.xxhash64(F.lit(seed), F.lit(epoch), "doc_id"), F.lit(rounds))
            == round_index
        )
        network = _train_round(
            docs.where(in_round),
            model,
            mask_rate,
            learning_rate / (1 + step) ** 0.5,
            [seed, step],
        )
        model = replace(model, network=network)
    return LanguageModel(model, rare_words)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `n_tokens`, `pseudo_log_likelihood` and `pseudo_perplexity` columns, computed over each row's full text.

    A text that is null or has no words gets a score of 0 and a null perplexity. Scores are joined back on a 128-bit
    text hash, so `docs` is read twice, and the texts are shuffled only if the caller keeps that column.
    """
    join_keys = {
        name: F.xxhash64(F.lit(name), F.col("text").cast("string"))
        for name in _TEXT_HASH_COLUMNS
    }
    class_scores = stage(
        _score_word_classes(
            docs.select(F.col("text").cast("string")).withColumns(join_keys),
            model.classes,
        )
    )
    rare_tokens = class_scores.select(
        "number", F.explode("rare_words").alias("word")
    ).join(model.rare_words, "word")
    adjustments = rare_tokens.groupBy("number").agg(
        F.sum("log_count").alias("log_counts")
    )
    scores = class_scores.join(adjustments, "number", "left").withColumn(
        "score", F.col("score") + F.zeroifnull("log_counts")
    )
    return restore_passthrough_columns(
        lookup_join(
            encode_passthrough_columns(docs, **join_keys),
            scores,
            _TEXT_HASH_COLUMNS,
            ["n_tokens", "score"],
        ),
        n_tokens=F.col("n_tokens"),
        pseudo_log_likelihood=F.col("score"),
        pseudo_perplexity=F.exp(-F.try_divide("score", "n_tokens")),
    )


def _score_word_classes(texts: DataFrame, model: WordClassModel) -> DataFrame:
    """Return one row per distinct text with a surrogate key (`number`), `n_tokens`, `score` and `rare_words` hashes."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for batch, batch_texts in iter_text_slices(batches):
            hashes = _distinct_word_hashes(words := TokenizedTexts.of(batch_texts))
            ids = broadcast_model.value.ids_of(hashes)[words.codes]
            sums = row_sums(
                broadcast_model.value.log_probabilities(ids, words.offsets),
                words.offsets,
                np.float64,
            )
            is_rare = ids >= _FIRST_RARE_CLASS_ID
            rare_words = pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[words.offsets], hashes[words.codes[is_rare]]
            )
            join_keys = {name: batch[name] for name in _TEXT_HASH_COLUMNS}
            yield pa.record_batch(
                {
                    **join_keys,
                    "n_tokens": words.counts,
                    "score": sums,
                    "rare_words": rare_words,
                }
            )

    schema = "hash_high long, hash_low long, n_tokens long, score double, rare_words array<long>"
    scores = map_batches(texts, score_batches, schema).dropDuplicates(
        _TEXT_HASH_COLUMNS
    )
    return scores.withColumn("number", F.monotonically_increasing_id())


def _distinct_word_hashes(words: TokenizedTexts) -> np.ndarray:
    return hash_strings(words.distinct).view(np.int64)


def _build_vocabulary(docs: DataFrame, seed: int) -> tuple[WordClassModel, DataFrame]:
    def count_words(batches: Batches) -> Batches:
        for _, texts in iter_text_slices(batches):
            words = TokenizedTexts.of(texts)
            yield pa.record_batch(
                {"word": _distinct_word_hashes(words), "n": np.bincount(words.codes)}
            )

    word_counts = map_batches(docs.select("text"), count_words, "word long, n long")
    word_counts = stage(word_counts.groupBy("word").agg(F.sum("n").alias("n")))
    frequent_words = word_counts.where(F.col("n") >= _min_vocabulary_count(word_counts))
    vocab_rows = (
        frequent_words.orderBy(F.desc("n"), "word")
        .limit(_FIRST_RARE_CLASS_ID)
        .collect()
    )
    hashes, vocab_counts = np.array(vocab_rows, np.int64).reshape(-1, 2).T

    counts = np.zeros(VOCAB_SIZE, np.int64)
    for class_index, total in (
        word_counts.groupBy(F.pmod("word", F.lit(_NUM_RARE_CLASSES)))
        .agg(F.sum("n"))
        .collect()
    ):
        counts[_FIRST_RARE_CLASS_ID + class_index] = total
    np.subtract.at(
        counts, _FIRST_RARE_CLASS_ID + hashes % _NUM_RARE_CLASSES, vocab_counts
    )
    log_class_totals = np.log1p(counts).astype(np.float32)
    counts[: len(hashes)] = vocab_counts

    rare_words = word_counts.where("n > 1")
    if vocab_rows:
        cutoff = vocab_rows[-1]
        rare_words = rare_words.where(
            (F.col("n") < cutoff.n)
            | ((F.col("n") == cutoff.n) & (F.col("word") > cutoff.word))
        )
    # Single-precision log counts sum exactly in double precision, so scores do not depend on summation order.
    rare_words = rare_words.select("word", F.log("n").cast("float").alias("log_count"))
    return (
        WordClassModel(
            pd.Index(hashes), log_class_totals, WindowNetwork.initial(counts, seed)
        ),
        rare_words,
    )


def _min_vocabulary_count(word_counts: DataFrame) -> int:
    """Return the minimum count for a word to get its own id.

    Filtering on it before the top-k query stops every task from sending a full vocabulary of candidates.
    """
    histogram = sorted(
        word_counts.where("n > 1").groupBy("n").count().collect(), reverse=True
    )
    cumulative = zip(histogram, accumulate(num_words for _, num_words in histogram))
    return next(
        (count for (count, _), total in cumulative if total >= _FIRST_RARE_CLASS_ID), 2
    )


def _train_round(
    docs: DataFrame,
    model: WordClassModel,
    mask_rate: float,
    learning_rate: float,
    seed: list,
) -> WindowNetwork:
    """Train one replica per partition and return their average, weighted by the number of masked words.

    The parameter vector is averaged in chunks on the executors.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Batches) -> Batches:
        trainer = AdaGradTrainer(broadcast_model.value.network, learning_rate)
        num_examples = 0
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for _, texts in iter_text_slices(batches):
            words = TokenizedTexts.of(texts)
            ids = broadcast_model.value.ids_of(_distinct_word_hashes(words))[
                words.codes
            ]
            masked_indices = rng.permutation(
                np.flatnonzero(rng.random(len(ids)) < mask_rate)
            )
            trainer.learn(
                build_context_windows(ids, words.offsets).take(masked_indices, axis=0),
                ids[masked_indices],
            )
            num_examples += len(masked_indices)
        if num_examples:
            parameters = trainer.network.parameters
            starts = np.arange(0, len(parameters), _PARAMETERS_PER_ROW)
            values = to_binary_array(parameters, np.append(starts, len(parameters)))
            yield pa.record_batch(
                {
                    "start": starts,
                    "weight": np.full(len(starts), num_examples),
                    "values": values,
                }
            )

    def average_chunks(batches: Batches) -> Batches:
        for start, rows in groupby(iter_rows(batches), itemgetter("start")):
            weighted_sum, total_weight = 0.0, 0
            for row in rows:
                weighted_sum += row["weight"] * np.frombuffer(
                    row["values"], np.float32
                ).astype(np.float64)
                total_weight += row["weight"]
            yield pa.record_batch(
                {
                    "start": [start],
                    "values": [
                        (weighted_sum / total_weight).astype(np.float32).tobytes()
                    ],
                }
            )

    chunks = map_batches(
        docs.select("text"), train_partition, "start long, weight long, values binary"
    )
    means = map_batches(
        chunks.repartition("start").sortWithinPartitions("start"),
        average_chunks,
        "start long, values binary",
    )
    parameters = b"".join(values for _, values in sorted(means.collect()))
    broadcast_model.destroy()
    return (
        WindowNetwork(np.frombuffer(parameters, np.float32))
        if parameters
        else model.network
    )
