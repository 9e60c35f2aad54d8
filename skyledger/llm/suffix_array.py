"""Generalized suffix array construction by prefix doubling (Manber and Myers, 1993), and the LCP array.

Each row is a suffix. `position` is the position of its first symbol, and positions are consecutive within a
sequence; `length` is the number of symbols to the end of the sequence. `rank` is the number of smaller suffixes, so
a group of `ties` suffixes that still compare equal shares the rank at which the group starts in the array.

Every step is an aggregation, an equi-join or a window over a bounded bucket. Equal suffixes are aggregated before
ranking, so skew from frequent symbols or duplicate sequences does not enlarge the window partitions.
"""

from __future__ import annotations

from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.execution import stage
from skyledger.llm.prefix_sums import with_prefix_sum

_END_SENTINEL = -1


def rank_bucket(rank_col: str, n_suffixes: int) -> Column:
    """Map ranks to about sqrt(`n_suffixes`) buckets, each a contiguous range of about that many ranks."""
    return F.expr(f"{rank_col} DIV {isqrt(n_suffixes) + 1}")


def sort_suffixes(suffixes: DataFrame) -> DataFrame:
    """Refine `rank` and `ties` from first-symbol order to full suffix order.

    Each iteration sorts the suffixes tied on their first `depth` symbols by the rank of the suffix `depth` positions
    later, which doubles the depth. A suffix that is unique or exhausted keeps its rank and leaves the active set
    (Larsson and Sadakane, 2007), so that set shrinks. The number of iterations is logarithmic in the length of the
    longest repeat. `ranks` lists a suffix's ranks at depths 1, 2, 4 and so on. Other columns are passed through.
    """
    n_suffixes = suffixes.count()
    depth = 1
    resolved_parts = []
    active = suffixes.withColumn("ranks", F.array("rank"))
    while True:
        is_unresolved = (F.col("ties") > 1) & (F.col("length") >= depth)
        all_suffixes = reduce(DataFrame.unionByName, resolved_parts, active)
        unresolved = active.filter(is_unresolved)
        if unresolved.isEmpty():
            return all_suffixes
        resolved_parts.append(active.filter(~is_unresolved))
        next_ranks = all_suffixes.select(
            (F.col("position") - depth).alias("position"),
            F.col("rank").alias("follower"),
        )
        pairs = unresolved.join(next_ranks, "position", "left")
        pairs = pairs.withColumn(
            "follower",
            F.when(F.col("length") > depth, F.col("follower")).otherwise(_END_SENTINEL),
        )
        active = stage(_refine_ranks(pairs, n_suffixes))
        depth = 2 * depth


def _refine_ranks(pairs: DataFrame, n_suffixes: int) -> DataFrame:
    groups = pairs.groupBy("rank", "follower").agg(F.count("*").alias("ties"))
    bucket = rank_bucket("follower", n_suffixes)
    groups = with_prefix_sum(
        groups,
        "smaller",
        F.col("ties"),
        keys=["rank"],
        bucket=bucket,
        order=["follower"],
    )
    new_rank = F.col("rank") + F.col("smaller")
    joined = pairs.drop("ties").join(groups, ["rank", "follower"])
    return joined.withColumns(
        {"rank": new_rank, "ranks": F.array_append("ranks", new_rank)}
    ).drop("follower", "smaller")


def lcp_array(sorted_suffixes: DataFrame) -> DataFrame:
    """Return `lcp`, the longest common prefix length with the previous rank, for each distinct `rank` but the first.

    Two suffixes with the same rank at some depth share that many symbols. Both advance by the greatest such depth
    and are compared again, so each iteration determines one bit of the result.
    """
    groups = sorted_suffixes.groupBy("rank", "ties").agg(
        F.min("position").alias("here")
    )
    previous = groups.select(
        (F.col("rank") + F.col("ties")).alias("rank"), F.col("here").alias("there")
    )
    pairs = groups.join(previous, "rank").select(
        "rank", "here", "there", F.lit(0).alias("lcp")
    )
    resolved_parts = []
    while True:
        for side in ("here", "there"):
            rank_lookup = sorted_suffixes.select("position", "ranks", "length")
            pairs = pairs.join(
                rank_lookup.toDF(side, f"{side}_ranks", f"{side}_length"), side
            )
        n_equal_levels = F.size(
            F.filter(
                "here_ranks", lambda rank, level: rank == F.get("there_ranks", level)
            )
        )
        pairs, step = pairs.withColumn(
            "step", F.floor(F.pow(2, n_equal_levels - 1))
        ), F.col("step")
        pairs = stage(
            pairs.select(
                "rank",
                *[
                    (F.col(name) + step).alias(name)
                    for name in ("here", "there", "lcp")
                ],
                ((step > 1) & (step < F.least("here_length", "there_length"))).alias(
                    "may_share_more"
                ),
            )
        )
        resolved_parts.append(pairs.filter("NOT may_share_more").select("rank", "lcp"))
        pairs = pairs.filter("may_share_more")
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, resolved_parts)
