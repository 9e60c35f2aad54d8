from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.llm.mixing import (
    WILDCARD,
    UNKNOWN,
    MixtureSpec,
    allocate_budgets,
    mix_documents,
)
from tests.helpers import collect_multiset, frame, get_query_plan
from tests.llm.texts import split_words

DOCS_SCHEMA = "doc_id long, text string, domain string, lang string, source string"
MIXTURE = MixtureSpec(
    {("web",): 3, (WILDCARD, "en"): 2, ("web", "en"): 0.5, ("spam",): 0},
    corpus_share=1.3,
    max_epochs=2.5,
)


def collect_budgets(
    spark, token_counts: dict[tuple, int], mixture: MixtureSpec
) -> dict[tuple, int]:
    leaves_df = frame(spark, "path array<string>, tokens long", *token_counts.items())
    return {
        tuple(row.path): row.budget
        for row in allocate_budgets(leaves_df, mixture).collect()
    }


def allocate_expected_budgets(
    path: tuple, budget: float, capacities: dict[tuple, int], weights
) -> dict[tuple, float]:
    """Recursively split the budget by weight, capping each child at its capacity and redistributing the excess."""
    if path in capacities:
        return {path: budget}
    child_capacities = Counter()
    for leaf, capacity in capacities.items():
        child_capacities[leaf[: len(path) + 1]] += capacity * (
            leaf[: len(path)] == path
        )
    active_weights = {
        node: weights.get(node, weights.get((*[WILDCARD] * len(path), node[-1]), 1))
        for node in +child_capacities
    }
    allocations = {}
    while active_weights:
        shares = {
            node: (budget - sum(allocations.values()))
            * active_weights[node]
            / sum(active_weights.values())
            for node in active_weights
        }
        allocations |= {
            node: child_capacities[node]
            for node in shares
            if child_capacities[node] < shares[node]
        } or shares
        active_weights = {
            node: weight
            for node, weight in active_weights.items()
            if node not in allocations
        }
    return {
        leaf: n
        for node in allocations
        for leaf, n in allocate_expected_budgets(
            node, allocations[node], capacities, weights
        ).items()
    }


def test_redistributes_unused_budget_to_siblings_before_ancestors(spark):
    token_counts = {
        ("a", "x"): 10,
        ("a", "y"): 1000,
        ("b", "x"): 1000,
        ("b", "y"): 1000,
        ("c", "x"): 20,
        ("c", "y"): 40,
    }
    budgets = collect_budgets(
        spark, token_counts, MixtureSpec({}, ("domain", "source"), total_tokens=600)
    )
    assert budgets == dict(zip(token_counts, [10, 260, 135, 135, 20, 40]))


def test_samples_each_leaf_in_epoch_and_hash_order_up_to_budget(spark, many_partitions):
    rng = Random(1)
    paths = [
        (domain, lang, f"s{n}")
        for domain in ("web", "law", "spam")
        for lang in ("en", None)
        for n in range(3)
    ]
    path_weights = [40, *[rng.random() ** 3 * 10 + 0.2 for _ in paths[1:]]]
    rows = [
        (n, "w " * rng.randint(0, 30), *rng.choices(paths, path_weights)[0])
        for n in range(6000)
    ]
    rows += [rows[0], (None, "no id", *paths[0]), (6001, None, *paths[0])]
    docs_df = frame(spark, DOCS_SCHEMA, *rows)
    epoch_hashes = F.array(
        *[
            F.xxhash64(F.lit(0), F.lit(epoch).cast("long"), "doc_id")
            for epoch in range(3)
        ]
    )
    docs_by_leaf = defaultdict(list)
    for row in docs_df.withColumn("draws", epoch_hashes).collect():
        docs_by_leaf[row.domain, row.lang or UNKNOWN, row.source].append(
            (row.draws, row.doc_id, len(split_words(row.text)))
        )

    token_counts = {
        path: sum(n_tokens for *_, n_tokens in docs)
        for path, docs in docs_by_leaf.items()
    }
    capacities = {
        path: int(2.5 * count)
        for path, count in token_counts.items()
        if path[0] != "spam"
    }
    budgets = collect_budgets(spark, token_counts, MIXTURE)
    assert budgets == pytest.approx(
        allocate_expected_budgets(
            (), 1.3 * sum(token_counts.values()), capacities, MIXTURE.weights
        ),
        abs=2,
    )

    expected = Counter()
    for path, remaining in budgets.items():
        for epoch in range(3):
            is_full_epoch = remaining >= token_counts[path]
            previous_hashes = None
            for hashes, doc_id, n_tokens in sorted(
                docs_by_leaf[path], key=lambda doc: doc[0][epoch]
            ):
                if is_full_epoch or remaining > 0 or hashes == previous_hashes:
                    expected[doc_id, epoch, n_tokens] += 1
                    remaining = remaining - n_tokens
                    previous_hashes = hashes
    mixed_df = mix_documents(docs_df.repartition(5), MIXTURE)
    assert collect_multiset(mixed_df, "doc_id", "epoch", "n_tokens") == expected
    assert not any(
        keyword in get_query_plan(mixed_df) for keyword in ("Python", "Pandas", "Arrow")
    )


def test_sample_depends_on_seed_and_handles_column_name_collisions(spark):
    docs_df = spark.range(200).select(
        *[F.col("id").alias(name) for name in ("doc_id", "path", "tokens", "epoch")]
    )
    mixture = MixtureSpec({}, ["source"], total_tokens=100)
    docs_df = docs_df.withColumn("source", F.lit("s"))
    first, second = [
        mix_documents(docs_df, replace(mixture, seed=seed), tokens=F.lit(2)).collect()
        for seed in (1, 2)
    ]
    assert len(first) == len(second) == 50 and {row.doc_id for row in first} != {
        row.doc_id for row in second
    }
    assert all(row.doc_id == row.path == row.tokens and row.epoch == 0 for row in first)


def test_handles_input_without_tokens_and_rejects_negative_weights(spark):
    assert mix_documents(frame(spark, DOCS_SCHEMA), MIXTURE).isEmpty()
    assert mix_documents(frame(spark, DOCS_SCHEMA, {"doc_id": 1}), MIXTURE).isEmpty()
    with pytest.raises(ValueError):
        MixtureSpec({("web",): -1})
