"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Identical shingle sets are deduplicated to one representative.
2. PartEnum signatures that occur in only one set are dropped. Each set also prunes as many of its most frequent
   signatures, which come from boilerplate, as it safely can. Similar sets retain at least their rarest shared one.
3. The remaining candidates are clustered. Each cluster pair (the `meeting` column) contains the sets that share a
   signature across the two clusters. Both sides of a pair are split into blocks of bounded size, and a task
   compares two blocks (a tile) exactly with one matrix product. Candidate pairs are never materialized as rows.

Rows with a null `doc_id` are excluded from matching. Rows that share an id are treated as one document, which can
match through any of its texts. A text that is null or has no words matches nothing. Columns other than `doc_id` and
`text` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from skyledger.llm.arrays import to_binary_array, mix_hash64
from skyledger.llm.columns import (
    carried,
    select_id_and_text,
    restore_passthrough_columns,
    encode_passthrough_columns,
)
from skyledger.llm.execution import (
    Batches,
    batch_by_size,
    map_batches,
    iter_rows,
    stage,
    iter_text_slices,
)
from skyledger.llm.partenum import PartEnum, intersection_sizes, shingle_sets
from skyledger.operators.graph import connected_components
from skyledger.operators.lookups import lookup_join

_ELIGIBLE_DOC_FILTER = "doc_id IS NOT NULL AND n_shingles > 0"
_POSTINGS_PER_BATCH = 1 << 20
# Minimum weight of a set when sizing blocks, so that a tile's row count is bounded as well as its shingle count.
_MIN_WEIGHT = 512


class _Tile(NamedTuple):
    """The shingle sets of one or two blocks, sorted by id, with their pairwise comparison matrices."""

    ids: np.ndarray
    in_left: np.ndarray
    in_right: np.ndarray
    intersections: np.ndarray
    unions: np.ndarray
    linked: np.ndarray


class JaccardJoin:
    """Match documents where 100 * intersection >= `min_percent` * union, using shingles of `shingle_words` words.

    The constructor generates the candidates eagerly. `block_shingles` controls task size and does not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        shingle_words: int = 5,
        min_percent: int = 80,
        block_shingles: int = 1 << 17,
    ):
        if shingle_words < 1 or not 1 <= min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and min_percent must lie between 1 and 100"
            )
        self._min_percent = min_percent
        self._block_shingles = block_shingles
        docs = select_id_and_text(docs)
        scheme = PartEnum(min_percent)
        self._profiles = stage(_profiles(docs, shingle_words, scheme))
        by_fingerprint = self._profiles.where(_ELIGIBLE_DOC_FILTER).groupBy(
            "fingerprint", "spare"
        )
        self._classes = stage(
            by_fingerprint.agg(F.min("doc_id").alias("representative_id"))
        )

        docs = docs.where("doc_id IS NOT NULL")
        self._postings = stage(
            _prune_frequent_postings(
                _find_shared_postings(docs, shingle_words, scheme), self._classes
            )
        )
        candidates = lookup_join(
            docs, stage(_assign_anchor_docs(self._postings)), ["doc_id"], how="inner"
        )
        self._sets = stage(_sets(candidates, shingle_words).distinct())

    def membership(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `representative_id`, the smallest id with an identical set."""
        eligible = self._profiles.where(_ELIGIBLE_DOC_FILTER).join(
            self._classes, "fingerprint"
        )
        ineligible = self._profiles.where(~F.expr(_ELIGIBLE_DOC_FILTER)).withColumn(
            "representative_id", F.col("doc_id")
        )
        columns = ["doc_id", "n_shingles", "representative_id"]
        return eligible.select(*columns).unionByName(ineligible.select(*columns))

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives, with `doc_id` < `other_id`, and their `jaccard` similarity.

        The pair count is quadratic in the size of a near-duplicate group; `components` avoids enumerating them.
        """
        members = self._meetings(
            self._sets.withColumns(
                {"cluster": F.col("home"), "is_settled": F.lit(False)}
            )
        )
        edges = self._verify(members, _all_blocks, _similarity_edges, "jaccard double")
        return edges.groupBy("doc_id", "other_id").agg(
            F.max("jaccard").alias("jaccard")
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

        The first pass compares the blocks of each anchor group (`home`) along a binary tree, which takes linear work
        and connects even very large near-duplicate groups. The second pass makes the result exact by comparing all
        sets that share a signature. It skips pairs within such a large group, where more edges cannot change the
        components, and pairs within a single-block anchor group, which have already been compared.
        """
        duplicate_edges = self.membership().select(
            "doc_id", F.col("representative_id").alias("other_id")
        )
        by_anchor = self._sets.selectExpr(
            "home AS meeting", "doc_id", "weight", "true AS in_left", "true AS in_right"
        )
        labels = _assign_component_ids(
            duplicate_edges.union(
                self._verify(by_anchor, _adjacent_tree_blocks, _spanning_edges)
            )
        )

        candidates = self._sets.drop("shingles").join(labels, "doc_id", "left")
        candidates = candidates.withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
        for df, group_key in ((candidates, "component_id"), (self._sets, "home")):
            size_flags = df.groupBy(group_key).agg(
                (F.sum("weight") > self._block_shingles).alias(f"large_{group_key}")
            )
            candidates = lookup_join(candidates, size_flags, [group_key], hot_keys=True)
        cluster_columns = {
            "cluster": F.expr(
                "if(large_component_id, concat('group ', component_id), concat('home ', home))"
            ),
            "is_settled": F.expr("large_component_id OR NOT large_home"),
        }
        if not (
            remaining := self._meetings(candidates.withColumns(cluster_columns))
        ).isEmpty():
            labels = _assign_component_ids(
                labels.union(self._verify(remaining, _all_blocks, _spanning_edges))
            )

        labelled = self._profiles.join(labels, "doc_id", "left")
        return labelled.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )

    def _meetings(self, candidates: DataFrame) -> DataFrame:
        """Assign each set to a side of every cluster pair (`meeting`) in which it must be compared.

        A set is paired with each other cluster that has one of its signatures, and with its own unless `is_settled`.

        `circle` is a hash of the clusters that contain a signature. Near duplicates share dozens of signatures but
        few distinct cluster sets, so postings are deduplicated on this hash before the fan-out join. A hash
        collision only adds extra comparisons.
        """
        candidates = stage(
            candidates.select("doc_id", "weight", "cluster", "is_settled")
        )
        postings = self._postings.join(candidates, "doc_id")
        cluster_sets = (
            postings.select("signature", "cluster").distinct().groupBy("signature")
        )
        cluster_sets = cluster_sets.agg(
            F.bit_xor(F.xxhash64("cluster")).alias("circle"),
            F.count("*").alias("clusters"),
        )
        members = lookup_join(
            postings,
            cluster_sets.where("clusters > 1"),
            ["signature"],
            how="inner",
            hot_keys=True,
        )
        members = stage(
            members.select("circle", "cluster", "doc_id", "weight").distinct()
        )
        other_clusters = members.select(
            "circle", F.col("cluster").alias("other")
        ).distinct()
        cross_cluster = (
            members.join(other_clusters, "circle")
            .where("cluster != other")
            .drop("circle")
        )
        intra_cluster = (
            candidates.where("NOT is_settled")
            .drop("is_settled")
            .withColumn("other", F.col("cluster"))
        )
        pair_members = cross_cluster.unionByName(intra_cluster)
        pair_key_expr = "concat(least(cluster, other), ' and ', greatest(cluster, other)) AS meeting"
        side_exprs = "cluster <= other AS in_left", "cluster >= other AS in_right"
        return stage(
            pair_members.selectExpr(
                pair_key_expr, "doc_id", "weight", *side_exprs
            ).distinct()
        )

    def _verify(
        self,
        members: DataFrame,
        partners_fn: Callable[..., Column],
        edges_fn: Callable[[_Tile], dict],
        *extra_fields: str,
    ) -> DataFrame:
        """Compare each block of a cluster pair with the opposite-side blocks selected by `partners_fn`.

        `edges_fn` converts a compared tile into output rows (`doc_id`, `other_id` and any `extra_fields`).
        """
        min_percent = self._min_percent
        in_left = F.col("in_left")
        in_right = F.col("in_right")

        def compare_tiles(batches: Batches) -> Batches:
            by_tile = groupby(iter_rows(batches), itemgetter("tile"))
            edges = (
                pa.record_batch(edges_fn(_compare_sets(list(rows), min_percent)))
                for _, rows in by_tile
            )
            yield from map(
                pa.concat_batches,
                batch_by_size(edges, lambda batch: 16 + batch.num_rows, 1 << 14),
            )

        counts = [
            F.ceil(F.sum(F.when(side, F.col("weight"))) / self._block_shingles)
            for side in (in_left, in_right)
        ]
        block_counts = (
            members.groupBy("meeting")
            .agg(*counts)
            .toDF("meeting", "left_blocks", "right_blocks")
        )
        tiled = lookup_join(members, block_counts, ["meeting"], hot_keys=True)
        own = F.col("own")
        partner = F.col("partner")
        tiled = tiled.withColumn(
            "own",
            F.expr("pmod(xxhash64(doc_id), if(in_left, left_blocks, right_blocks))"),
        )
        tiled = tiled.withColumn(
            "partner",
            F.explode(
                partners_fn(own, F.expr("if(in_left, right_blocks, left_blocks)"))
            ),
        )
        # When a cluster is paired with itself, the lower-numbered block goes on the left side.
        sides = {
            "in_left": ~in_right | in_left & (own <= partner),
            "in_right": ~in_left | in_right & (own >= partner),
        }
        tile = F.concat_ws(
            " ",
            "meeting",
            F.expr("if(in_left, own, partner)"),
            F.expr("if(in_left, partner, own)"),
        )
        tiled = tiled.withColumns(sides).select(tile.alias("tile"), "doc_id", *sides)
        tiled = tiled.join(self._sets.select("doc_id", "shingles"), "doc_id")
        tiled = tiled.repartition("tile").sortWithinPartitions("tile", "doc_id")
        return map_batches(
            tiled,
            compare_tiles,
            ", ".join(["doc_id long", "other_id long", *extra_fields]),
        )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each connected component, preserving all columns.

    Ties between rows with that id are broken by the smallest row hash. All rows with a null id are kept.
    """
    components = JaccardJoin(
        docs, shingle_words=shingle_words, min_percent=min_percent
    ).components()
    canonical_docs = components.where("doc_id = component_id")
    encoded = encode_passthrough_columns(docs, doc_id=F.col("doc_id").cast("long"))
    window = Window.partitionBy("doc_id").orderBy(
        F.xxhash64(F.to_json(F.struct(*map(carried, docs.columns))))
    )
    deduped = (
        encoded.where("doc_id IS NOT NULL")
        .withColumn("number", F.row_number().over(window))
        .where("number = 1")
    )
    deduped = deduped.join(canonical_docs, "doc_id", "left_semi").drop("number")
    return restore_passthrough_columns(
        deduped.unionByName(encoded.where("doc_id IS NULL"))
    )


def _all_blocks(_: Column, blocks: Column) -> Column:
    return F.sequence(F.lit(0), blocks - 1)


def _adjacent_tree_blocks(own: Column, blocks: Column) -> Column:
    """Return the parent and children of block `own` in a binary tree. The root is its own parent."""
    return F.filter(
        F.array_distinct(F.array(F.shiftright(own, 1), 2 * own, 2 * own + 1)),
        lambda block: block < blocks,
    )


def _profiles(docs: DataFrame, shingle_words: int, scheme: PartEnum) -> DataFrame:
    def compute_profiles(batches: Batches) -> Batches:
        for batch, texts in iter_text_slices(batches):
            shingles, offsets = shingle_sets(texts, shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": [
                        xxh3_128_digest(shingle_set)
                        for shingle_set in np.split(shingles, offsets[1:-1])
                    ],
                    "spare": list(scheme.spare_signatures(np.diff(offsets))),
                }
            )

    return map_batches(
        docs,
        compute_profiles,
        "doc_id long, n_shingles long, fingerprint binary, spare array<int>",
    )


def _sets(candidates: DataFrame, shingle_words: int) -> DataFrame:
    def build_shingle_sets(batches: Batches) -> Batches:
        for batch, texts in iter_text_slices(batches):
            shingles, offsets = shingle_sets(texts, shingle_words)
            columns = {
                "weight": np.maximum(np.diff(offsets), _MIN_WEIGHT),
                "shingles": to_binary_array(shingles, offsets),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "home": batch["home"]} | columns
            )

    return map_batches(
        candidates,
        build_shingle_sets,
        "doc_id long, home long, weight long, shingles binary",
    )


def _find_shared_postings(
    docs: DataFrame, shingle_words: int, scheme: PartEnum
) -> DataFrame:
    """Return the (`signature`, `doc_id`) postings whose signature occurs more than once, using a single shuffle.

    A signature that repeats within a batch is already known to be shared. To avoid skew, its postings get salted
    keys and one marker row with a null id is emitted under the original key. Even a signature found in most
    documents therefore sends only one row per batch to its partition.
    """

    def iter_signatures(batches: Batches):
        for batch, texts in iter_text_slices(batches):
            signatures, row_indices = scheme.signatures(
                *shingle_sets(texts, shingle_words)
            )
            yield signatures, batch["doc_id"].to_numpy()[row_indices]

    def emit_postings(batches: Batches) -> Batches:
        for chunks in batch_by_size(
            iter_signatures(batches), lambda chunk: len(chunk[0]), _POSTINGS_PER_BATCH
        ):
            signatures, ids = map(np.concatenate, zip(*chunks))
            is_shared = pd.Index(signatures).duplicated(keep=False)
            keys = np.where(
                is_shared, signatures ^ mix_hash64(ids).view(np.int64), signatures
            )
            yield pa.record_batch(
                {
                    "key": keys,
                    "doc_id": ids,
                    "shared": pa.array(signatures, mask=~is_shared),
                }
            )
            nulls = pa.nulls(
                len(markers := pd.unique(signatures[is_shared])), pa.int64()
            )
            yield pa.record_batch({"key": markers, "doc_id": nulls, "shared": nulls})

    postings = map_batches(docs, emit_postings, "key long, doc_id long, shared long")
    postings = postings.withColumn(
        "holders", F.count("*").over(Window.partitionBy("key"))
    )
    shared = postings.where(
        "doc_id IS NOT NULL AND (shared IS NOT NULL OR holders > 1)"
    )
    return shared.select(F.coalesce("shared", "key").alias("signature"), "doc_id")


def _prune_frequent_postings(postings: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the representatives' shared postings, dropping the `spare` most frequent per document and parity.

    Each posting includes `first_holder`, the smallest representative id with that signature.
    """
    budgets = classes.select(
        F.col("representative_id").alias("doc_id"),
        F.posexplode("spare").alias("parity", "spare"),
    )
    budgets = budgets.groupBy("doc_id", "parity").agg(F.min("spare").alias("spare"))
    postings = postings.withColumn(
        "parity", F.col("signature").bitwiseAND(1).cast("int")
    )
    postings = stage(postings.join(budgets, ["doc_id", "parity"]))

    stats = postings.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("first_holder")
    )
    shared = lookup_join(
        postings, stats.where("holders > 1"), ["signature"], how="inner", hot_keys=True
    )
    frequency_window = Window.partitionBy("doc_id", "parity").orderBy(
        F.desc("holders"), "signature"
    )
    rare = shared.withColumn("number", F.row_number().over(frequency_window)).where(
        "number > spare"
    )
    return rare.select("signature", "doc_id", "first_holder")


def _assign_anchor_docs(postings: DataFrame) -> DataFrame:
    """Assign each set an anchor (`home`): the smallest document id within two hops over shared signatures.

    Almost all near duplicates get the same anchor, even if each shares few signatures with the lowest-id document
    of the group. More hops would only chain unrelated groups together.
    """
    one_hop = postings.groupBy("doc_id").agg(F.min("first_holder").alias("home"))
    signature_anchors = (
        lookup_join(postings, one_hop, ["doc_id"])
        .groupBy("signature")
        .agg(F.min("home").alias("home"))
    )
    return (
        lookup_join(postings, signature_anchors, ["signature"], hot_keys=True)
        .groupBy("doc_id")
        .agg(F.min("home").alias("home"))
    )


def _compare_sets(rows: list[dict], min_percent: int) -> _Tile:
    intersections = intersection_sizes(
        [np.frombuffer(row["shingles"], np.uint64) for row in rows]
    )
    unions = (
        np.add.outer(intersections.diagonal(), intersections.diagonal()) - intersections
    )
    columns = [
        np.array([row[name] for row in rows])
        for name in ("doc_id", "in_left", "in_right")
    ]
    return _Tile(
        *columns, intersections, unions, 100 * intersections >= min_percent * unions
    )


def _similarity_edges(tile: _Tile) -> dict:
    cross_side = np.outer(tile.in_left, tile.in_right)
    matches = np.nonzero(
        tile.linked & (cross_side | cross_side.T) & np.less.outer(tile.ids, tile.ids)
    )
    jaccard = tile.intersections[matches] / tile.unions[matches]
    return {
        "doc_id": tile.ids[matches[0]],
        "other_id": tile.ids[matches[1]],
        "jaccard": jaccard,
    }


def _spanning_edges(tile: _Tile) -> dict:
    """Return an edge from each non-root set to the smallest id in its connected component within the tile."""
    roots = np.arange(len(tile.ids))
    while (
        (min_roots := np.where(tile.linked, roots, len(roots)).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return {"doc_id": tile.ids[non_roots], "other_id": tile.ids[roots[non_roots]]}


def _assign_component_ids(edges: DataFrame) -> DataFrame:
    """Return the `component_id` of each `doc_id` that appears in an edge."""
    labels = connected_components(edges.toDF("a", "b"))
    min_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    labels = lookup_join(labels, min_ids, ["component"], hot_keys=True)
    return stage(labels.select(F.col("node").alias("doc_id"), "component_id"))
