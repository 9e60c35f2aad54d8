"""Resample a corpus to target weights over a hierarchy such as domain, language and source, without UDFs.

The token budget is allocated top-down. A node can supply its tokens up to `max_epochs` times. Any shortfall is
redistributed to its siblings, and to an ancestor's siblings only if that ancestor's whole subtree is exhausted. Each
leaf fills its budget with full epochs plus a prefix of one more, where an epoch is its documents in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.columns import (
    quoted_col,
    restore_passthrough_columns,
    encode_passthrough_columns,
)
from skyledger.llm.execution import stage
from skyledger.llm.prefix_sums import exclusive_prefix_sum
from skyledger.llm.words import word_count

WILDCARD = "*"
UNKNOWN = "unknown"

# Each leaf's sampling cutoff is refined using the top 8 bits of the sample hash, then 16, 24 and finally all 64.
_SAMPLE_HASH_SHIFTS = (56, 48, 40, 0)


@dataclass(frozen=True)
class MixtureSpec:
    """Target weights and token budget for a data mixture.

    `levels` lists the hierarchy's columns, top level first. `weights` sets a node's weight relative to its siblings.
    It is looked up by full path, such as ("web", "en"), then by name with wildcard ancestors, such as
    (WILDCARD, "en"), and falls back to `default_weight`. A weight of 0 excludes a subtree. The budget is
    `total_tokens` if set, otherwise `corpus_share` of the corpus's tokens.
    """

    weights: Mapping[tuple[str, ...], float]
    levels: Sequence[str] = ("domain", "lang", "source")
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        numeric_values = [
            *self.weights.values(),
            self.default_weight,
            self.total_tokens or 0,
            self.corpus_share,
        ]
        if not self.levels or min(*numeric_values, self.max_epochs) < 0:
            raise ValueError(
                "A mixture needs a level, and no negative weight, budget or number of epochs"
            )

    def path(self) -> Column:
        return F.array(
            *[
                F.coalesce(quoted_col(level).cast("string"), F.lit(UNKNOWN))
                for level in self.levels
            ]
        )

    def weight(self, depth: int) -> Column:
        """Return the weight of the node at the one-based `depth` of the `path` column."""
        entries = [
            (F.array(*map(F.lit, key)), F.lit(float(weight)))
            for key, weight in self.weights.items()
        ]
        weight_map = F.create_map(*chain(*entries)).cast("map<array<string>, double>")
        lookup_keys = F.slice("path", 1, depth), F.array(
            *[F.lit(WILDCARD)] * (depth - 1), F.col("path")[depth - 1]
        )
        return F.coalesce(
            *[F.try_element_at(weight_map, key) for key in lookup_keys],
            F.lit(float(self.default_weight)),
        )


def mix_documents(
    docs: DataFrame, mixture: MixtureSpec, *, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, adding `n_tokens`, a zero-based `epoch` and `epoch_order`.

    `tokens` is the document size and defaults to the word count of `text`; null counts as 0. The document that
    crosses a leaf's budget is included. Null level values map to the `UNKNOWN` node, and a leaf without tokens
    produces no rows. Duplicate rows all count, and rows in a leaf that share a `doc_id`, including null, are sampled
    together. The result is independent of partitioning, and empty input gives empty output.
    """
    tokens = (
        word_count("text")
        if tokens is None
        else F.greatest(tokens.cast("long"), F.lit(0))
    )
    rows = encode_passthrough_columns(
        docs, path=mixture.path(), doc_id=F.col("doc_id"), tokens=tokens
    )
    doc_sizes = stage(rows.select("path", "doc_id", "tokens"))
    leaves = allocate_budgets(
        stage(doc_sizes.groupBy("path").agg(F.sum("tokens").alias("tokens"))), mixture
    )
    leaves = leaves.filter("budget > 0").selectExpr(
        "path", "budget DIV tokens AS epochs", "budget % tokens AS rest"
    )
    leaves = stage(leaves)

    def sample_hash(epoch_col: str) -> Column:
        return F.xxhash64(F.lit(mixture.seed), F.col(epoch_col).cast("long"), "doc_id")

    partial_epoch_docs = doc_sizes.join(leaves.filter("rest > 0"), "path").select(
        "path", "tokens", sample_hash("epochs").alias("draw")
    )
    sampling_plan = stage(
        leaves.join(
            _find_sampling_cutoffs(partial_epoch_docs, leaves), "path", "left"
        ).drop("rest")
    )
    n_copies = F.col("epochs") + F.when(
        sample_hash("epochs") <= F.col("last_draw"), 1
    ).otherwise(0)
    sampled = (
        rows.join(sampling_plan, "path")
        .filter(n_copies > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_copies - 1)))
    )
    return restore_passthrough_columns(
        sampled,
        n_tokens=F.col("tokens"),
        epoch=F.col("epoch").cast("int"),
        epoch_order=sample_hash("epoch"),
    )


def allocate_budgets(leaves: DataFrame, mixture: MixtureSpec) -> DataFrame:
    """Add a token `budget` to each leaf (`path`, `tokens`), dropping those with no tokens or a zero weight on their path."""
    depths = range(1, len(mixture.levels) + 1)
    total_budget = F.coalesce(
        F.lit(mixture.total_tokens),
        F.round(F.sum("tokens") * mixture.corpus_share).cast("long"),
    )
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total_budget.alias("budget")
    )

    leaves = leaves.filter(
        F.least("tokens", *[mixture.weight(depth) for depth in depths]) > 0
    )
    for depth in depths:
        nodes = leaves.groupBy(F.slice("path", 1, depth).alias("path"))
        nodes = nodes.agg(
            F.sum(F.floor(F.col("tokens") * mixture.max_epochs)).alias("supply")
        )
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth - 1), "weight": mixture.weight(depth)}
        )
        budgets = _allocate_sibling_budgets(
            nodes.join(budgets.toDF("parent", "to_share"), "parent")
        )
    return leaves.join(budgets, "path")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children in proportion to weight, capping each at its supply.

    Siblings reach their cap in ascending order of supply per weight. Each row computes a candidate rate (tokens per
    unit of weight) assuming all earlier siblings are capped; the actual rate is the maximum of these candidates.
    """
    sort_keys = [F.col("supply") / F.col("weight"), "path"]
    remaining_window = (
        Window.partitionBy("parent")
        .orderBy(*map(F.desc, sort_keys))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rate = (
        F.col("to_share") - exclusive_prefix_sum(F.col("supply"), ["parent"], sort_keys)
    ) / F.sum("weight").over(remaining_window)
    nodes = nodes.withColumn("rate", rate).withColumn(
        "rate", F.max("rate").over(Window.partitionBy("parent"))
    )
    return nodes.selectExpr(
        "path", "CAST(least(supply, round(rate * weight)) AS BIGINT) AS budget"
    )


def _find_sampling_cutoffs(docs: DataFrame, leaves: DataFrame) -> DataFrame:
    """Find, for each leaf, the sample hash cutoff `last_draw` needed to reach `rest` tokens.

    To avoid sorting a leaf, tokens are summed by hash range and only the range containing the cutoff is refined
    further. A leaf of any size therefore produces only a few hundred aggregate rows per step.
    """
    for shift in _SAMPLE_HASH_SHIFTS:
        docs = docs.withColumn("range", F.shiftright("draw", shift))
        ranges = docs.groupBy("path", "range").agg(F.sum("tokens").alias("tokens"))
        ranges = ranges.join(leaves.select("path", "rest"), "path")
        ranges = ranges.withColumn(
            "rest",
            F.col("rest") - exclusive_prefix_sum(F.col("tokens"), ["path"], ["range"]),
        )
        leaves = stage(ranges.filter("rest BETWEEN 1 AND tokens"))
        docs = docs.join(leaves, ["path", "range"], "left_semi")
    return leaves.select("path", F.col("range").alias("last_draw"))
