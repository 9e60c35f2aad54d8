"""Deduplicate repeated runs of lines within and across documents, keeping the first occurrence.

Lines are mapped to ids, and the id sequences of all documents are sorted into one suffix array. The occurrences of a
run are then adjacent and form a longest common prefix (LCP) interval. In each interval, the earliest occurrence in
the corpus is kept. Texts are read once to compute the ids and shuffled once to remove the duplicates; all other
steps shuffle only numeric columns.

Lines are split on line feeds and compared after trimming whitespace. Blank lines neither match nor interrupt a run,
and are removed only when they lie between two removed lines. The corpus is ordered by `doc_id`, nulls last, then by
a hash of the text. Rows with the same id and text are treated as one document and get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.columns import (
    carried,
    select_id_and_text,
    restore_passthrough_columns,
    encode_passthrough_columns,
)
from skyledger.llm.execution import stage
from skyledger.llm.prefix_sums import exclusive_prefix_sum, with_prefix_sum
from skyledger.llm.suffix_array import lcp_array, rank_bucket, sort_suffixes
from skyledger.llm.words import WHITESPACE
from skyledger.operators.lookups import lookup_join

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]
_HASH_BUCKET_SHIFT = 64 - 14


def remove_repeated_runs(docs: DataFrame, *, min_chars: int = 1) -> DataFrame:
    """Remove from `text` every run of lines that also starts earlier in the corpus, by default regardless of length.

    With a larger `min_chars`, a shorter line is removed only as part of a repeated run of at least that length. The
    first occurrence of every line is kept. Returns all input rows and columns, plus `n_removed_lines` and
    `removed_runs` (see `find_repeated_runs`). Null texts and texts without such runs are unchanged; a full duplicate
    of an earlier text becomes empty.
    """
    run = F.struct("first_line", "last_line", "n_lines", "source_doc_id")
    runs_by_doc = find_repeated_runs(docs, min_chars=min_chars).groupBy(*_DOCUMENT_KEYS)
    runs_by_doc = runs_by_doc.agg(
        F.sort_array(F.collect_list(run)).alias("runs"),
        F.sum("n_lines").alias("n_lines"),
    )
    rows = encode_passthrough_columns(
        docs,
        row_id=F.col("doc_id").cast("long"),
        row_hash=F.xxhash64(F.col("text").cast("string")),
    )
    join_condition = F.col("row_id").eqNullSafe(F.col("doc_id")) & (
        F.col("row_hash") == F.col("text_hash")
    )
    text = F.col(carried("text"))
    has_runs = F.isnotnull("runs")
    rows = rows.join(runs_by_doc, join_condition, "left").withColumn(
        "lines", F.when(has_runs, F.split(text, "\n"))
    )
    return restore_passthrough_columns(
        rows,
        text=F.when(has_runs, _strip_runs(F.col("lines"), F.col("runs"))).otherwise(
            text
        ),
        n_removed_lines=F.zeroifnull("n_lines"),
        removed_runs=F.coalesce("runs", F.array()),
    )


def find_repeated_runs(docs: DataFrame, *, min_chars: int = 1) -> DataFrame:
    """Return the duplicate occurrences of maximal repeated runs, merging those that overlap or are adjacent.

    Each row has the document's `doc_id` and `text_hash`, the run's zero-based `first_line` and `last_line`, its
    non-blank line count `n_lines`, and the `source_doc_id` where the start of the run first occurs.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    lines = stage(
        _add_window_bounds(_find_repeated_lines(stage(_explode_lines(docs))), min_chars)
    )
    suffixes = sort_suffixes(
        lines.select(
            "position", "length", "rank", "ties", "doc_id", "shortest", "longest"
        )
    )
    flagged_lines = lines.join(
        _find_duplicate_positions(suffixes, lines.count()), "position", "left"
    )

    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("position")
    position = F.col("position")
    duplicates = flagged_lines.withColumn(
        "reach", F.max(position + F.col("copied")).over(doc_window)
    ).filter("position < reach")
    runs = duplicates.withColumn(
        "run", position - F.row_number().over(doc_window)
    ).groupBy(*_DOCUMENT_KEYS, "run")
    return runs.agg(
        F.min("line").alias("first_line"),
        F.max("line").alias("last_line"),
        F.count("*").alias("n_lines"),
        F.min_by("source_doc_id", "line").alias("source_doc_id"),
    ).drop("run")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with a 128-bit hash and a `position` that increases in corpus order."""
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    lines = texts.select(
        *_DOCUMENT_KEYS, F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    lines = lines.withColumn("content", F.btrim("content", F.lit(WHITESPACE))).filter(
        "content != ''"
    )
    hashes = [
        F.xxhash64(F.lit(name), "content").alias(name) for name in _LINE_HASH_COLUMNS
    ]
    lines = lines.select(
        *_DOCUMENT_KEYS, "line", F.length("content").alias("chars"), *hashes
    ).distinct()
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "line"
    )
    return sorted_lines.withColumn("position", F.monotonically_increasing_id())


def _find_repeated_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, with their id as `rank`. A repeated run cannot span a unique line.

    A line's id is the total number of occurrences of repeated lines with a smaller hash, so it also serves as the
    initial rank for prefix doubling.
    """
    hash_counts = (
        lines.groupBy(*_LINE_HASH_COLUMNS)
        .agg(F.count("*").alias("ties"))
        .filter("ties > 1")
    )
    bucket = F.shiftright("hash_high", _HASH_BUCKET_SHIFT)
    line_ids = with_prefix_sum(
        hash_counts,
        "rank",
        F.col("ties"),
        keys=[],
        bucket=bucket,
        order=_LINE_HASH_COLUMNS,
    )
    return lines.join(line_ids, _LINE_HASH_COLUMNS).drop(*_LINE_HASH_COLUMNS)


def _add_window_bounds(lines: DataFrame, min_chars: int) -> DataFrame:
    """Add each suffix's `length` and the sizes of its `shortest` and `longest` tight windows, all in lines.

    A window is tight if it has at least `min_chars` characters but falls below that when its first line, or its last,
    is dropped. Any run that is long enough is covered by its tight windows, so only their LCP intervals are needed.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_DOCUMENT_KEYS).orderBy("position")
    )
    segment_keys = [*_DOCUMENT_KEYS, "stretch"]
    lines = lines.withColumn("stretch", F.col("position") - row_number)
    lines = lines.withColumn(
        "chars_before", exclusive_prefix_sum(F.col("chars"), segment_keys, ["position"])
    )

    segment_window = Window.partitionBy(*segment_keys).orderBy("chars_before")
    full_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_long_enough = (
        F.sum("chars").over(full_window) - F.col("chars_before") >= min_chars
    )
    lines = lines.withColumns(
        {
            "length": F.max("position").over(full_window) - F.col("position") + 1,
            "shortest": F.when(
                is_long_enough,
                F.count("*").over(segment_window.rangeBetween(0, min_chars - 1)),
            ),
        }
    )
    return lines.withColumn(
        "longest",
        F.greatest(
            "shortest", F.coalesce(F.lead("shortest").over(segment_window), "length")
        ),
    )


def _find_duplicate_positions(suffixes: DataFrame, n_suffixes: int) -> DataFrame:
    """Return positions with an earlier occurrence in one of their LCP intervals; `copied` is the match length in lines."""
    groups = suffixes.filter("shortest IS NOT NULL").groupBy(
        "rank", "shortest", "longest"
    )
    groups = groups.agg(
        F.min("position").alias("first"), F.min_by("doc_id", "position").alias("doc_id")
    )
    members = groups.join(lcp_array(suffixes), "rank", "left").fillna(0, "lcp")
    members = stage(
        members.withColumn("depth", F.explode(F.sequence("shortest", "longest")))
    )

    # At each depth, a new interval starts wherever the LCP with the previous suffix is less than that depth.
    start_flag = (F.col("lcp") < F.col("depth")).cast("long")
    bucket = rank_bucket("rank", n_suffixes)
    members = with_prefix_sum(
        members, "opened", start_flag, keys=["depth"], bucket=bucket, order=["rank"]
    )
    members = stage(members.withColumn("interval", F.col("opened") + start_flag))
    intervals = members.groupBy("depth", "interval")
    intervals = intervals.agg(
        F.min("first").alias("source"),
        F.min_by("doc_id", "first").alias("source_doc_id"),
    )

    sources = lookup_join(
        members.select("rank", "depth", "interval"),
        intervals,
        ["depth", "interval"],
        hot_keys=True,
    )
    duplicates = (
        suffixes.select("position", "rank")
        .join(sources, "rank")
        .filter("position > source")
        .groupBy("position")
    )
    return duplicates.agg(
        F.max("depth").alias("copied"),
        F.max_by("source_doc_id", "depth").alias("source_doc_id"),
    )


def _strip_runs(lines: Column, runs: Column) -> Column:
    starts = F.array_prepend(F.transform(runs["last_line"], lambda line: line + 1), 0)
    stops = F.array_append(runs["first_line"], F.size(lines))
    retained_slices = F.zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return F.array_join(F.flatten(retained_slices), "\n")
