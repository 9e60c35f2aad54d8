"""Indexed WARC 1.1 (ISO 28500) archives of web pages.

An archive is a directory containing `.warc.gz` files under `files` (one gzip member per record) and a Parquet
table, `index`. Readers filter the index; the selected rows are sorted by file and offset, and nearby records are
coalesced into a single range read, so a lookup never has to scan a file.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.blobs import create_file, new_file_name, open_file
from skyledger.llm.execution import (
    Batches,
    batch_by_size,
    map_batches,
    iter_rows,
    stage,
)
from skyledger.sources.files import StorageDirectory

_TEXT, _LONG = pa.string(), pa.int64()
_PAGE_FIELDS = {
    "page_id": _LONG,
    "url": _TEXT,
    "record_type": _TEXT,
    "refers_to": _LONG,
    "payload_digest": _TEXT,
}
_INDEX_SCHEMA = pa.schema(
    _PAGE_FIELDS | {"file": _TEXT, "offset": _LONG, "length": _LONG}
)
_RECORD_SCHEMA = pa.schema(_PAGE_FIELDS | {"payload": pa.binary()})

# Non-alphanumeric characters that RFC 3986 allows in a URI.
_URI_SAFE_CHARS = "-._~:/?#[]@!$&'()*+,;=%"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
# Reads are assigned to tasks in 2**25-byte file ranges. _REQUEST_BYTES limits the size of each request and batch.
_RANGE_BUCKET_BITS = 25
_REQUEST_BYTES = 8 << 20


@dataclass(frozen=True)
class WarcArchive:
    spark: SparkSession
    location: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        location: str,
        *,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 1000,
        file_bytes: int = 1 << 30,
    ) -> WarcArchive:
        """Write one record per row (`page_id`, `url`, `html`), using the UTF-8 encoded HTML as the payload.

        Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID is written
        as a response, and the others as revisit records that reference it and omit the payload. Null HTML becomes
        an empty payload. Null URLs and IDs read back as null, and a null ID sorts below all others. Duplicate rows
        produce duplicate records. Extra columns are ignored, and empty input produces an empty index. Raises
        `FileExistsError` if the archive already exists.
        """
        archive_dir = StorageDirectory(pages.sparkSession, location)
        if archive_dir.has("index"):
            raise FileExistsError(location)
        files_dir = f"{archive_dir.qualified()}/files"
        warc_date = (
            (captured_at or datetime.now())
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_records(batches: Batches) -> Batches:
            entries = _write_files(iter_rows(batches), files_dir, warc_date, file_bytes)
            for chunk in batch_by_size(entries, lambda _: 1, 4096):
                yield pa.RecordBatch.from_pylist(chunk, _INDEX_SCHEMA)

        index_df = map_batches(
            _plan_records(pages, min_revisit_bytes),
            write_records,
            from_arrow_schema(_INDEX_SCHEMA),
        )
        stage(index_df, f"{location}/index")
        return cls(pages.sparkSession, location)

    def index(self) -> DataFrame:
        """Return the index, with one row per record.

        Columns: `page_id`, `url`, `record_type`, `refers_to`, `payload_digest`, `file`, `offset`, `length`.
        """
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.location}/index"
        )

    def records(
        self, selected: DataFrame | None = None, *, max_gap: int = 256 << 10
    ) -> DataFrame:
        """Read and parse the records for the `selected` index rows (default: all). Revisits have a null `payload`.

        Records at most `max_gap` bytes apart are coalesced into one request.
        """
        files_dir = f"{StorageDirectory(self.spark, self.location).qualified()}/files"

        def read_records(batches: Batches) -> Batches:
            records = _read_ranges(
                coalesce_ranges(iter_rows(batches), max_gap, _REQUEST_BYTES), files_dir
            )
            for chunk in batch_by_size(
                records,
                lambda record: 1024 + len(record["payload"] or b""),
                _REQUEST_BYTES,
            ):
                yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)

        ranges_df = (self.index() if selected is None else selected).select(
            "file", "offset", "length"
        )
        # Derive the partition count from the bytes to read. By default, Spark would base it on the index size.
        num_partitions = (
            ranges_df.agg(F.shiftright(F.sum("length"), _RANGE_BUCKET_BITS)).first()[0]
            or 0
        )
        num_partitions = max(num_partitions, self.spark.sparkContext.defaultParallelism)
        ranges_df = ranges_df.repartition(
            num_partitions, "file", F.shiftright("offset", _RANGE_BUCKET_BITS)
        )
        return map_batches(
            ranges_df.sortWithinPartitions("file", "offset"),
            read_records,
            from_arrow_schema(_RECORD_SCHEMA),
        )

    def pages(self, selected: DataFrame | None = None) -> DataFrame:
        """Like `records`, but resolve each revisit to its response's payload, even if the response is not selected."""
        index_df = self.index()
        selected = index_df if selected is None else selected
        is_revisit = F.col("record_type") == "revisit"
        revisits_df = selected.where(is_revisit)
        digests_df = revisits_df.select("payload_digest").distinct()
        responses_df = (
            index_df.where(~is_revisit)
            .join(digests_df, "payload_digest")
            .dropDuplicates(["payload_digest"])
        )
        payloads_df = self.records(responses_df).select("payload_digest", "payload")
        # Force a sort-merge join: Spark's size estimate is based on the index rows and ignores the payloads.
        resolved_df = (
            self.records(revisits_df)
            .drop("payload")
            .join(payloads_df.hint("merge"), "payload_digest", "left")
        )
        return self.records(selected.where(~is_revisit)).unionByName(resolved_df)


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_bytes: int
) -> Iterator[list[dict]]:
    """Yield one group of index entries per range read. The entries must be sorted by file and offset."""
    group = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - group[-1]["offset"] - group[-1]["length"] > max_gap
            or entry["offset"] + entry["length"] - group[0]["offset"] > max_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    pages = pages.withColumns(
        {"payload_digest": F.sha1("payload"), "payload_bytes": F.length("payload")}
    )
    is_large = F.col("payload_bytes") >= min_revisit_bytes
    by_digest = pages.where(is_large).groupBy(F.col("payload_digest").alias("copy_key"))
    responses_df = by_digest.agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("copies")
    ).where("copies > 1")
    # Small (e.g. empty) payloads are not deduplicated. Keying them by page ID avoids skew and never matches a digest.
    join_key = F.when(is_large, F.col("payload_digest")).otherwise(
        F.col("page_id").cast("string")
    )
    is_revisit = F.isnotnull("response_id") & ~F.col("response_id").eqNullSafe(
        F.col("page_id")
    )
    return (
        pages.withColumn("copy_key", join_key)
        .join(responses_df, "copy_key", "left")
        .select(
            "page_id",
            "url",
            F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            F.when(is_revisit, F.col("response_id")).alias("refers_to"),
            "payload_digest",
            "payload_bytes",
            F.when(~is_revisit, F.col("payload")).alias("payload"),
        )
    )


def _write_files(
    pages: Iterator[dict], files_dir: str, warc_date: str, file_bytes: int
) -> Iterator[dict]:
    """Write pages to WARC files, rolling over at `file_bytes`, and yield an index entry for each page."""
    for file_number, first_page in enumerate(pages):
        with create_file(
            files_dir, file_name := new_file_name(file_number, "warc.gz")
        ) as out:
            offset = 0
            for page in chain([first_page], pages):
                length = out.write(
                    gzip.compress(
                        _format_record(page, warc_date), compresslevel=4, mtime=0
                    )
                )
                yield {column: page[column] for column in _PAGE_FIELDS} | {
                    "file": file_name,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= file_bytes:
                    break


def _read_ranges(entry_groups: Iterable[list[dict]], files_dir: str) -> Iterator[dict]:
    for entries in entry_groups:
        start = entries[0]["offset"]
        stop = entries[-1]["offset"] + entries[-1]["length"]
        with open_file(files_dir, entries[0]["file"]) as file:
            data = memoryview(file.read_at(stop - start, start))
        for entry in entries:
            yield _parse_record(
                gzip.decompress(data[entry["offset"] - start :][: entry["length"]])
            )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}')}>"


def _format_record(page: dict, warc_date: str) -> bytes:
    url, digest = page["url"], page["payload_digest"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = http_header.encode() + _BLANK_LINE + (page["payload"] or b"")
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        # The encoding of WARC-Target-URI is lossy, so this field preserves the exact original URL.
        "Page-URL": url and quote(url, safe=_URI_SAFE_CHARS.replace("%", "")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["record_type"] == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["refers_to"], digest)
        fields["Refers-To-Page-ID"] = page["refers_to"]
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in fields.items() if value is not None],
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or body[int(fields["Content-Length"]) :] != _BLANK_LINE
    ):
        raise ValueError("The index does not point at one whole WARC record")
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    is_response = fields["WARC-Type"] == "response"
    return {
        "page_id": page_id and int(page_id),
        "url": fields.get("Page-URL") and unquote(fields["Page-URL"]),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": (
            body.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)[2]
            if is_response
            else None
        ),
    }
