"""Tests for lossless WARC round trips. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import json
import random
import zlib
from collections import Counter

import pytest

from skyledger.llm import warc
from skyledger.llm.warc_records import format_record
from skyledger.session import create_small_df
from tests.llm.corpora import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def read_gzip_members(path):
    """Return the decompressed contents of each gzip member in a file."""
    data, members = path.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def normalise_and_read_records(spark, base_dir):
    output_dir = str(base_dir / "members")
    reports = warc.normalise_archives(
        spark, str(base_dir / "my streams%"), output_dir
    ).collect()
    return (
        reports,
        warc.read_records(warc.read_index(spark, output_dir), output_dir).collect(),
    )


def test_pages_round_trip_and_large_duplicates_become_revisit_records(
    unbroadcast, tmp_path
):
    large_html, small_html = "é" * 50, "x" * 99
    random_hex = random.Random(1).randbytes(2**21).hex()
    warc_like_html = f"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n{random_hex}"
    expected = [
        (7, large_html, 3),
        (3, large_html, None),
        (3, large_html, None),
        (None, large_html, 3),
        (1, small_html, None),
        (2, small_html, None),
        (4, None, None),
        (5, "", None),
        (6, warc_like_html, None),
    ]
    urls = {4: None, 5: "http://example.org/\r\nWARC-Type: revisit"}
    rows = [
        (n, urls.get(n, f"http://example.org/{n}"), html) for n, html, _ in expected
    ]
    pages_df = with_conflicting_columns(
        create_small_df(unbroadcast, rows, PAGE_SCHEMA), "payload", "original"
    )
    assert warc.write_archives(pages_df, str(tmp_path / "my streams%")) == len(rows)
    assert {
        len(read_gzip_members(path)) for path in tmp_path.glob("my streams%/*.gz")
    } == {1}

    reports, actual = normalise_and_read_records(unbroadcast, tmp_path)
    assert not any(report.error for report in reports)

    def build_expected_record(page_id, html, refers_to):
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if refers_to else ("response", payload)
        )
        return (
            page_id,
            record_type,
            refers_to,
            stored_payload,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )

    assert Counter(
        (
            r.page_id,
            r.record_type,
            r.refers_to,
            r.payload,
            r.payload_bytes,
            r.payload_digest,
        )
        for r in actual
    ) == Counter(build_expected_record(*page) for page in expected)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path / "my streams%"))


def test_each_record_becomes_gzip_member_at_indexed_offset(spark, tmp_path):
    records = [
        format_record({"WARC-Type": "resource"}, b"%d" % n * n) for n in range(50)
    ]
    warc_bytes = b"".join(records)
    source_dir = tmp_path / "my streams%"
    (source_dir / "deeper").mkdir(parents=True)
    (source_dir / "a.warc.gz").write_bytes(gzip.compress(warc_bytes))
    two_members = gzip.compress(warc_bytes[:999]) + gzip.compress(warc_bytes[999:])
    (source_dir / "deeper/a.warc.gz").write_bytes(two_members)
    (source_dir / "a.warc").write_bytes(warc_bytes)
    for _ in range(2):
        _, actual = normalise_and_read_records(spark, tmp_path)
    assert len(actual) == 150

    for archive in tmp_path.glob("members/*.warc.gz"):
        assert read_gzip_members(archive) == records
        data = archive.read_bytes()
        index = map(
            json.loads,
            archive.with_name(f"{archive.name}.idx").read_text().splitlines(),
        )
        assert [
            gzip.decompress(data[e["offset"] :][: e["length"]]) for e in index
        ] == records


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    record = format_record({"WARC-Type": "resource"}, b"block")
    corrupt_files = {
        "cut": gzip.compress(record + record[:-7]),
        "junk": gzip.compress(record + b"junk\r\n"),
        "unmeasured": gzip.compress(record + b"WARC/1.1\r\n\r\n"),
        "unfinished": gzip.compress(record)[:-4],
    }
    (tmp_path / "my streams%").mkdir()
    for name, data in corrupt_files.items():
        (tmp_path / f"my streams%/{name}.warc.gz").write_bytes(data)
    reports, actual = normalise_and_read_records(spark, tmp_path)
    assert [(report.records, bool(report.error)) for report in reports] == [
        (1, True)
    ] * 4
    assert [row.payload for row in actual] == [b"block"] * 4


def test_handles_empty_input(spark, tmp_path):
    assert (
        warc.write_archives(
            create_small_df(spark, [], PAGE_SCHEMA), str(tmp_path / "my streams%")
        )
        == 0
    )
    assert normalise_and_read_records(spark, tmp_path)[1] == []
