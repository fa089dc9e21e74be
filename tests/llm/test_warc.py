"""Test lossless WARC round trips, reads from arbitrary byte offsets and corruption detection."""

import gzip
import io
import random

import pytest

from nextbuy.llm.warc import read_warc, resolve_revisits, write_warc
from nextbuy.llm.warc_format import (
    CorruptArchiveError,
    encode_member,
    read_records_in_range,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def encode_members(blocks, level=6) -> list[bytes]:
    return [encode_member({"WARC-Type": "resource"}, block, level) for block in blocks]


def read_in_ranges(archive: bytes, step: int) -> list[bytes]:
    file, size = io.BytesIO(archive), len(archive)
    ranges = [(start, min(size, start + step)) for start in range(0, size, step)]
    return [
        record.block
        for byte_range in ranges
        for record in read_records_in_range(file, size, *byte_range)
    ]


@pytest.mark.parametrize("step", [1, 2, 61, 10**6])
def test_each_record_belongs_to_one_range(step):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        b"\r\n\r\nWARC/1.1\r\n",
        random.Random(0).randbytes(300),
    ]
    assert read_in_ranges(b"".join(encode_members(blocks, level=0)), step) == blocks


def test_archive_nested_in_payload_is_not_parsed_as_records():
    nested_archive = b"".join(
        encode_members(random.Random(n).randbytes(3000) for n in range(60))
    )
    blocks = [
        b"first",
        nested_archive,
        gzip.compress(b"no record"),
        nested_archive[: len(nested_archive) // 60],
    ]
    assert read_in_ranges(b"".join(encode_members(blocks, level=0)), 5000) == blocks


@pytest.mark.parametrize("damaged", [0, 3, 5])
@pytest.mark.parametrize("step", [7000, 10**6])
def test_corrupt_member_raises(damaged, step):
    # Deliberately corrupt one byte of one gzip member.
    members = encode_members(random.Random(n).randbytes(40_000) for n in range(6))
    members[damaged] = b"\x00" + members[damaged][1:]
    with pytest.raises(CorruptArchiveError):
        read_in_ranges(b"".join(members), step)


def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large):
    rows = [
        (page_id, page_id and f"http://example.org/{page_id}", html)
        for page_id, html in EDGE_CASE_ROWS
    ]
    rows += [(100 + n, None, "a much copied page") for n in range(30)]
    output_dir = str(tmp_path / "with space")
    write_warc(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)), output_dir
    )

    records = resolve_revisits(
        read_warc(spark, output_dir, range_bytes=30_000)
    ).collect()
    restored = [(row.url, (row.original or row).payload.decode()) for row in records]
    assert to_multiset(restored) == to_multiset(
        (url, html or "") for _, url, html in rows
    )
    assert all(row.payload == b"" for row in records if row.record_type == "revisit")
    for archive in (tmp_path / "with space").glob("*.warc.gz"):
        assert gzip.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_duplicates_meeting_min_size_become_revisits_of_highest_id(spark, tmp_path):
    rows = [(1, "a\r\nb: c", "long"), (3, "c", "long"), (None, "n", "long")]
    rows += [(4, "d", "x"), (5, "e", "x")]
    write_warc(
        spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=2
    )
    records_df = resolve_revisits(read_warc(spark, str(tmp_path)), ["url"])
    assert to_multiset(records_df, "url", "original.url") == to_multiset(
        [("a%0D%0Ab: c", "c"), ("c", None), ("n", "c"), ("d", None), ("e", None)]
    )
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path))


def test_empty_table(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none"))
    assert resolve_revisits(read_warc(spark, str(tmp_path / "none"))).collect() == []
