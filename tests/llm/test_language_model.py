from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.language_model import score_documents, train_language_model
from skyledger.llm.window_network import (
    BASE,
    BOUNDARY_ID,
    VOCAB_SIZE,
    WindowNetwork,
    build_context_windows,
)
from skyledger.llm.words import TokenizedTexts
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, split_words


def generate_sentences(rng: Random, count: int) -> str:
    """Generate synthetic text of word pairs, so that each word is predictable from exactly one of its neighbours."""
    return " ".join(f"open{n} close{n}" for n in rng.choices(range(12), k=count))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    return train_language_model(
        documents(spark, [(n, generate_sentences(rng, 1500)) for n in range(300)]),
        mask_rate=0.5,
    )


def log_probabilities(model, text: str) -> np.ndarray:
    return model.log_probabilities(TokenizedTexts.of(pa.array([text])))


def test_predicts_held_out_words_from_left_and_right_context(model):
    scores = log_probabilities(model, generate_sentences(Random(2), 500))
    right_context_score = scores[0::2].mean()
    left_context_score = scores[1::2].mean()
    uniform_baseline = -np.log(24)
    assert min(right_context_score, left_context_score) > uniform_baseline / 4


def test_shuffled_and_out_of_domain_texts_score_lower(model):
    words = generate_sentences(Random(3), 200).split()
    texts = [
        " ".join(words),
        " ".join(Random(4).sample(words, len(words))),
        generate_text(Random(5), len(words)),
    ]
    in_domain, shuffled, out_of_domain = [
        log_probabilities(model, text).mean() for text in texts
    ]
    assert in_domain - 2 > shuffled > out_of_domain


def test_probabilities_sum_to_one_over_vocabulary(model):
    scores = model.network.log_probabilities(
        np.tile([3, 1, BOUNDARY_ID, BOUNDARY_ID], (VOCAB_SIZE, 1)),
        np.arange(VOCAB_SIZE),
    )
    assert np.exp(scores.astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_context_windows_exclude_target_and_respect_document_boundaries():
    boundary = BOUNDARY_ID
    windows = build_context_windows(np.array([1, 2, 3]), np.array([0, 2, 2, 3]))
    assert windows.tolist() == [
        [boundary, boundary, 2, boundary],
        [boundary, 1, boundary, boundary],
        [boundary] * 4,
    ]


def test_document_score_sums_all_token_log_probabilities(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_sentences(Random(6), 150_000)]),
        (None, "open1"),
        (None, "open1"),
    ]
    scored_rows = score_documents(
        documents(spark, rows).withColumn("n_tokens", F.lit("stale")), model
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert row.n_tokens == len(split_words(row.text)) and (
            row.pseudo_perplexity is None
        ) == (row.n_tokens == 0)
        assert row.pseudo_log_likelihood == pytest.approx(
            log_probabilities(model, row.text or "").sum(), rel=1e-3
        )


def test_empty_corpus_yields_uniform_model(spark):
    model = train_language_model(documents(spark, []))
    assert log_probabilities(model, "any word") == pytest.approx(
        -np.log(VOCAB_SIZE), rel=1e-5
    )
    assert score_documents(documents(spark, []), model).isEmpty()


def test_out_of_vocabulary_words_are_scored_by_frequency(spark):
    # Synthetic corpus: enough frequent words to overflow the vocabulary, and three rarer words in one hash bucket.
    candidates = [f"rare{n}" for n in range(40_000)]
    seen_often, seen_twice, unseen, *_ = np.array(candidates)[
        TokenizedTexts.of(pa.array(candidates)).hashes() % 4096 == 0
    ].tolist()
    frequent_text = " ".join(f"word{n}" for n in range(VOCAB_SIZE))
    model = train_language_model(
        documents(
            spark,
            enumerate([*[frequent_text] * 6, *[seen_often] * 5, *[seen_twice] * 2]),
        )
    )

    texts = [
        seen_often,
        seen_often,
        seen_twice,
        unseen,
        f"{seen_often} {seen_twice} {seen_often} {unseen}",
        frequent_text,
    ]
    scored_rows = score_documents(documents(spark, enumerate(texts)), model).collect()
    scores = {row.text: row.pseudo_log_likelihood for row in scored_rows}
    assert len(scored_rows) == len(texts)
    assert [
        scores[word] - scores[unseen] for word in (seen_often, seen_twice)
    ] == pytest.approx(np.log([5, 2]), abs=1e-4)
    for text in texts[-2:]:
        assert scores[text] == pytest.approx(
            log_probabilities(model, text).sum(dtype=float), rel=1e-6
        )
    assert len(model.classes.known_words) + model.rare_words.count() == VOCAB_SIZE + 2


def test_every_word_is_a_training_target(spark):
    n_words, counts = 1000, np.zeros(VOCAB_SIZE)
    counts[:n_words] = 2
    model = train_language_model(
        documents(spark, enumerate([" ".join(f"word{n}" for n in range(n_words))] * 2))
    )
    # Each of these ids has its own bias row for its last digit, which is updated only when that id is a target.
    is_updated = (model.network.biases != WindowNetwork.initial(counts, 0).biases).any(
        axis=1
    )
    assert np.flatnonzero(is_updated[-VOCAB_SIZE // BASE :]).tolist() == list(
        range(n_words)
    )


def test_predicts_held_out_words_with_default_settings(spark):
    rng = Random(1)
    model = train_language_model(
        documents(spark, [(n, generate_sentences(rng, 1500)) for n in range(300)])
    )
    scores = log_probabilities(model, generate_sentences(Random(2), 500))
    assert min(scores[0::2].mean(), scores[1::2].mean()) > -np.log(24) / 4
