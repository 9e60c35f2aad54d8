"""Size-aware joins that measure one side first, to avoid shuffling a large table or to salt skewed keys.

Measuring costs an extra scan of that side, so it should be a stored table or a checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import total
from skyledger.operators.bloom import KEY_HASH_COLUMN, key_hash, split_by_bloom_filter
from skyledger.operators.lookups import lookup_join
from skyledger.operators.placement import SOURCE_SPLIT_COL
from skyledger.session import materialize

# Size limit for explicit broadcasts, and the hash table overhead per key on top of the key's own bytes.
BROADCAST_BYTES = 32 << 20
_BYTES_PER_ENTRY = 48

# Up to this row count, a full shuffle is faster than working out which rows need shuffling.
FEW_ROWS = 100_000

_HOT_KEYS = 200


def key_bytes(keys: Sequence[str], where: Column | None = None) -> Column:
    """Return an aggregate estimating the broadcast size of `keys` in bytes, optionally filtered by `where`."""
    size = F.octet_length(F.concat_ws("", *keys)) + _BYTES_PER_ENTRY
    return total(size if where is None else F.when(where, size))


def select_join_keys(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Select the join keys of `df`, with a broadcast hint if their measured `size` is within the limit."""
    return (
        F.broadcast(df.select(*keys)) if size <= BROADCAST_BYTES else df.select(*keys)
    )


def exceeds_row_threshold(rows: DataFrame) -> bool:
    return rows.count() > FEW_ROWS


def split_by_candidate_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches for the keys of `batch` and definite non-matches, without shuffling it."""
    return split_by_bloom_filter(
        df, keys, batch.select(key_hash(keys)), BROADCAST_BYTES
    )


def split_by_keys_if_large(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Like `split_by_candidate_keys`, but treat every row of a small input as a possible match."""
    return (
        split_by_candidate_keys(rows, other, keys)
        if exceeds_row_threshold(rows)
        else (rows, rows.limit(0))
    )


def prefilter_by_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `df` to the keys of `batch`. A large key set may leave false positives, which do not affect a join.

    Other rows are dropped during the scan, so a later join's shuffle scales with the batch rather than with `df`.
    """
    size = batch.agg(key_bytes(keys)).first()[0]
    if size > BROADCAST_BYTES:
        return split_by_candidate_keys(df, batch, keys)[0]
    return lookup_join(
        df, select_join_keys(batch, keys, size), keys, how="left_semi", nulls_match=True
    )


def filter_by_keys(df: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join `df` to the keys of `batch`, avoiding a shuffle if the keys are small enough to broadcast."""
    size = batch.agg(key_bytes(keys)).first()[0]
    if size > BROADCAST_BYTES:
        df, _ = split_by_candidate_keys(df, batch, keys)
    return lookup_join(df, select_join_keys(batch, keys, size), keys, how="left_semi")


def exclude_by_keys(
    df: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    size: int | None = None,
    repartition_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Anti-join `df` against the keys of `batch`, measuring their `size` if it is not provided.

    If the keys are too large to broadcast, possible matches are shuffled and `repartition_fn` gets the false positives.
    """
    size = batch.agg(key_bytes(keys)).first()[0] if size is None else size
    excluded_keys = select_join_keys(batch, keys, size)
    if size <= BROADCAST_BYTES:
        return lookup_join(df, excluded_keys, keys, how="left_anti")
    candidates, unmatched = split_by_candidate_keys(df, batch, keys)
    false_positives = lookup_join(
        candidates.drop(SOURCE_SPLIT_COL), excluded_keys, keys, how="left_anti"
    )
    return unmatched.unionByName(
        repartition_fn(false_positives), allowMissingColumns=True
    )


def resolve_duplicate_keys(
    rows: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    other: DataFrame | None = None,
) -> DataFrame:
    """Compute `resolve(rows)` for a step, such as deduplication, that leaves rows with a unique key unchanged.

    Shuffling just the key hashes finds rows whose key may be duplicated within `rows` or in `other`. Only those rows
    are passed to `resolve`, and only the remaining rows keep their `SOURCE_SPLIT_COL`.
    """
    if not exceeds_row_threshold(rows):
        return resolve(rows.drop(SOURCE_SPLIT_COL))
    all_keys = rows if other is None else rows.select(*keys).union(other.select(*keys))
    duplicate_hashes = materialize(
        all_keys.groupBy(key_hash(keys))
        .count()
        .filter("count > 1")
        .select(KEY_HASH_COLUMN)
    )
    candidates, unique_rows = split_by_bloom_filter(
        rows, keys, duplicate_hashes, BROADCAST_BYTES
    )
    return unique_rows.unionByName(
        resolve(candidates.drop(SOURCE_SPLIT_COL)), allowMissingColumns=True
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    agg_exprs: Sequence[Column] = (),
) -> DataFrame:
    """Run a salted `lookup_join` that distributes hot keys and null keys across all partitions.

    A top-k sketch identifies the hot keys. Their rows are salted by hashing the `spread_by` column, and only their
    few matches in `lookup_df` are replicated per salt. If `lookup_df` can contain duplicate keys, `agg_exprs`
    aggregates them to one row per key, reusing the join's shuffle.
    """
    top_k = F.call_function("approx_top_k", F.col(key), F.lit(_HOT_KEYS))
    is_hot = F.col(key).isin(df.filter(F.isnotnull(key)).agg(top_k["item"]).first()[0])
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    salt = F.when(
        is_hot | F.isnull(key), F.pmod(F.hash(spread_by), F.lit(num_salts))
    ).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    replicated = lookup_df.withColumn("_salt", exploded_salts)
    if agg_exprs:
        replicated = replicated.groupBy(key, "_salt").agg(*agg_exprs)
    return lookup_join(
        df.withColumn("_salt", salt), replicated, [key, "_salt"], how=how
    ).drop("_salt")
