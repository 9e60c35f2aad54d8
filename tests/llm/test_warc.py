import gzip
from collections import Counter
from hashlib import sha1
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.llm.warc import WarcArchive, coalesce_ranges
from tests.helpers import collect_multiset, frame
from tests.llm.texts import generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic pages, including URLs and bodies that attempt WARC header and record injection.
ROWS = [
    (1, "http://example.com/a", LARGE),
    (9, "http://example.com/b c/ü%20?q=1", LARGE),
    (9, "http://example.com/b c/ü%20?q=1", LARGE),
    (None, "http://example.com/no-id", LARGE),
    (2, "http://example.com/\r\nWARC-Type: revisit", SMALL),
    (3, None, SMALL),
    (0, "", None),
    (5, "http://example.com/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (6, "http://example.com/long", generate_text(Random(1), 400_000)),
    *[
        (n, f"http://example.com/{n}", generate_text(Random(n), 300))
        for n in range(10, 50)
    ],
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("crawl of 100%")


@pytest.fixture(scope="module")
def archive(spark, folder):
    pages_df = (
        frame(spark, PAGES_SCHEMA, *ROWS)
        .repartition(3)
        .withColumns({"payload": F.lit(1), "offset": F.lit(2)})
    )
    return WarcArchive.write(pages_df, str(folder), file_bytes=8000)


def test_pages_round_trip(archive):
    def build_expected_row(page_id, url, html):
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 9
        return (
            page_id,
            url,
            *(("revisit", 9) if is_revisit else ("response", None)),
            sha1(payload).hexdigest(),
            payload,
        )

    assert collect_multiset(archive.pages()) == Counter(
        build_expected_row(*row) for row in ROWS
    )


def test_index_covers_gzip_members_without_gaps(archive, folder):
    end_offsets = Counter()
    record_ids = set()
    referenced_ids = set()
    for entry in archive.index().orderBy("offset").collect():
        assert entry.offset == end_offsets[entry.file]
        end_offsets[entry.file] += entry.length
        record = gzip.decompress(
            (folder / "files" / entry.file).read_bytes()[
                entry.offset : end_offsets[entry.file]
            ]
        )
        header, block = record.split(b"\r\n\r\n", 1)
        version, *header_lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in header_lines)
        assert (version, fields["WARC-Type"]) == ("WARC/1.1", entry.record_type)
        assert len(block) == int(fields["Content-Length"]) + 4
        assert entry.record_type == "response" or LARGE.encode() not in block
        record_ids.add(fields["WARC-Record-ID"])
        referenced_ids.add(fields.get("WARC-Refers-To"))
    assert len(end_offsets) > 3 and end_offsets == {
        path.name: path.stat().st_size for path in (folder / "files").iterdir()
    }
    assert len(referenced_ids & record_ids) == 1


def test_revisit_resolves_response_outside_selection(archive):
    selected_df = archive.index().filter("page_id IN (1, 3)")
    assert set(
        collect_multiset(archive.records(selected_df), "page_id", "payload")
    ) == {(1, None), (3, SMALL.encode())}
    assert set(collect_multiset(archive.pages(selected_df), "page_id", "payload")) == {
        (1, LARGE.encode()),
        (3, SMALL.encode()),
    }


def test_coalesces_only_nearby_ranges_in_same_file():
    byte_ranges = [
        ("a", 0, 10),
        ("a", 15, 10),
        ("a", 31, 10),
        ("a", 41, 95),
        ("b", 136, 10),
    ]
    entries = [
        dict(zip(("file", "offset", "length"), byte_range))
        for byte_range in byte_ranges
    ]
    assert [
        len(request) for request in coalesce_ranges(entries, max_gap=5, max_bytes=100)
    ] == [2, 1, 1, 1]


def test_empty_archive_round_trips_and_rejects_overwrite(spark, tmp_path):
    assert (
        WarcArchive.write(frame(spark, PAGES_SCHEMA), str(tmp_path)).pages().isEmpty()
    )
    with pytest.raises(FileExistsError):
        WarcArchive.write(frame(spark, PAGES_SCHEMA, ROWS[0]), str(tmp_path))
