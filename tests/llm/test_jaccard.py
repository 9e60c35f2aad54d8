from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets, mix_hash64
from skyledger.llm.jaccard import JaccardJoin, drop_near_duplicates
from skyledger.llm.partenum import PartEnum
from tests.helpers import collect_multiset, collect_by_key
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)


def build_shingles(text: str | None, width: int) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(
    shingle_sets: dict[int, frozenset], min_percent: int
) -> set[tuple[int, int]]:
    pairs = combinations(
        sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    )
    return {
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= min_percent * len(shingle_sets[a] | shingle_sets[b])
    }


def find_connected_components(doc_ids, edges) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in doc_ids}
    for edge in edges:
        min_label, max_label = sorted(labels[vertex] for vertex in edge)
        labels = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in labels.items()
        }
    return labels


def corpus() -> dict[int, str | None]:
    """Generate exact duplicates, small and large near-duplicate clusters, an edit chain and boilerplate-heavy texts."""
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two words"]
    edit_chain = []
    large_cluster_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    for size in (4, 9, 12, 20, 35, 60, 110, 400, 3000):
        original = generate_text(rng, size)
        texts += [
            original,
            original.upper(),
            *[apply_random_edits(rng, original, 1 + n * size // 120) for n in range(5)],
        ]
    for _ in range(25):
        edit_chain.append(
            apply_random_edits(rng, edit_chain[-1], 1)
            if edit_chain
            else generate_text(rng, 100)
        )
    texts += [
        apply_random_edits(rng, large_cluster_text, rng.randint(0, 5))
        for _ in range(90)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 30))}" for _ in range(30)
    ]
    return dict(
        zip(rng.sample(range(-50, 1000), len(texts + edit_chain)), texts + edit_chain)
    )


@settings(deadline=None, database=None, max_examples=400)
@given(st.integers(1, 400), st.integers(30, 99), st.floats(0, 1), st.integers(0, 1000))
def test_shared_signatures_exceed_spare_count_at_threshold(
    n_common, percent, split_ratio, seed
):
    n_different = n_common * (100 - percent) // percent
    elements = mix_hash64(np.arange(n_common + n_different), seed)
    n_left_only = round(split_ratio * n_different)
    sets = [elements[: n_left_only + n_common], elements[n_left_only:]]
    scheme = PartEnum(percent)
    sizes = np.array([len(members) for members in sets])
    signatures, set_indices = scheme.signatures(
        np.concatenate(sets), lengths_to_offsets(sizes)
    )
    shared = np.intersect1d(signatures[set_indices == 0], signatures[set_indices == 1])
    assert (
        n_different == 0
        or (
            np.bincount(shared & 1, minlength=2)
            > scheme.spare_signatures(sizes).max(axis=0)
        ).any()
    )


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"), [(3, 90, 1 << 17), (5, 80, 4096)]
)
def test_components_and_pairs_match_brute_force(spark, width, percent, block_shingles):
    texts = corpus()
    shingle_sets = {
        doc_id: build_shingles(text, width) for doc_id, text in texts.items()
    }
    edges = find_similar_pairs(shingle_sets, percent)
    docs_df = documents(spark, texts.items())
    join = JaccardJoin(
        docs_df, shingle_words=width, min_percent=percent, block_shingles=block_shingles
    )

    expected = {
        doc_id: (len(shingle_sets[doc_id]), label)
        for doc_id, label in find_connected_components(texts, edges).items()
    }
    assert (
        collect_by_key(join.components(), "doc_id", "n_shingles", "component_id")
        == expected
    )
    representatives = {
        a: min(
            b
            for b in shingle_sets
            if b == a or shingle_sets[a] and shingle_sets[b] == shingle_sets[a]
        )
        for a in shingle_sets
    }
    assert (
        collect_by_key(join.membership(), "doc_id", "representative_id")
        == representatives
    )
    expected_pairs = Counter(
        (a, b) for a, b in edges if (representatives[a], representatives[b]) == (a, b)
    )
    assert collect_multiset(join.pairs(), "doc_id", "other_id") == expected_pairs


def test_keeps_one_row_per_duplicate_cluster(spark):
    text = generate_text(Random(1), 200_000)
    other_text = generate_text(Random(2), 50)
    rows = [
        (5, text),
        (5, text),
        (8, f"{text} more"),
        (None, other_text),
        (9, other_text),
        (1, None),
        (2, None),
        (3, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows).withColumns(
            {"number": F.lit(7), "component_id": F.lit("x")}
        )
    )
    assert deduplicated_df.columns == ["doc_id", "text", "number", "component_id"]
    assert collect_multiset(
        deduplicated_df, "doc_id", "number", "component_id"
    ) == Counter((n, 7, "x") for n in (5, None, 9, 1, 2, 3))


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()
