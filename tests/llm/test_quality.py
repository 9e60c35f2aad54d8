from collections import Counter
from random import Random

import numpy as np
import pytest

from skyledger.llm.logistic import fit_calibration, sigmoid
from skyledger.llm.quality import score_quality, train_quality_model
from tests.helpers import collect_multiset, frame, get_query_plan
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, split_words

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int"


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def model(tables):
    docs_df, labels_df = tables
    return train_quality_model(docs_df, labels_df.where("doc_id % 3 != 0"))


def test_predicts_held_out_labels(tables, model):
    docs_df, labels_df = tables
    holdout_df = (
        score_quality(docs_df, model)
        .join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .where("NOT base_failed")
    )
    predictions = holdout_df.select("quality", "kept", "quality_probability").toPandas()
    assert predictions.quality.nunique() == 2
    assert (predictions.kept == (predictions.quality == 1)).mean() >= 0.98
    assert ((predictions.quality_probability - predictions.quality) ** 2).mean() < 0.02


def test_metrics_match_brute_force(spark, model):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices(["a", "b|", "é", " ", "\n", "\r\n", "\t"], k=400))
        for _ in range(30)
    ]
    fifty_words = " ".join(map(str, range(50)))
    borderline_texts = [
        fifty_words,
        fifty_words[:-3],
        f"{fifty_words} {'x ' * 50}",
        f"{fifty_words} {'x ' * 51}",
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                *borderline_texts,
                generate_text(rng, 300_000),
            ]
        ),
        (None, "a"),
        (None, "a"),
    ]
    scored_df = score_quality(documents(spark, rows), model)
    assert collect_multiset(scored_df, "doc_id", *METRIC_COLUMNS) == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )
    assert scored_df.where("base_failed AND kept").isEmpty()


def test_preserves_extra_columns_without_shuffle(spark, model):
    docs_df = frame(
        spark,
        "text string, KEPT string, `a.b` array<int>",
        ("short", "stale", [1, None]),
    )
    scored_df = score_quality(docs_df, model)
    assert (scored_df.first()["a.b"], scored_df.first().kept) == ([1, None], False)
    assert "Exchange" not in get_query_plan(scored_df)


def test_falls_back_to_base_rules_without_usable_labels(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(Random(1), 80)),
            (2, generate_text(Random(2), 80)),
            (3, None),
        ],
    )
    labels_df = frame(
        spark, LABELS_SCHEMA, (1, 0), (1, 1), (2, None), (None, 0), (3, 0), (99, 0)
    )
    scored_df = score_quality(docs_df, train_quality_model(docs_df, labels_df))
    assert set(
        collect_multiset(scored_df, "doc_id", "kept", "quality_probability")
    ) == {(n, n < 3, 0.5) for n in (1, 2, 3)}
    empty_df = documents(spark, [])
    assert score_quality(
        empty_df, train_quality_model(empty_df, frame(spark, LABELS_SCHEMA))
    ).isEmpty()


def test_training_on_only_positive_labels_keeps_similar_documents(spark):
    docs_df = documents(spark, [(n, generate_text(Random(n), 80)) for n in range(40)])
    model = train_quality_model(
        docs_df, frame(spark, LABELS_SCHEMA, *[(n, 1) for n in range(30)]), max_rows=20
    )
    assert score_quality(docs_df, model).where("NOT kept").isEmpty()


def test_calibration_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(1)
    margins = rng.normal(3, 2, 20_000)
    labels = (rng.random(len(margins)) < sigmoid(1.5 * margins - 4)).astype(float)
    assert fit_calibration(margins, labels) == pytest.approx((1.5, -4), rel=0.05)
