"""Test that WARC archives round-trip losslessly and corruption is isolated to affected records.

The pages and corrupt records are synthetic.
"""

import io
import random
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from edgelog.llm import plans, warc
from edgelog.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    build_dictionary_frame,
    format_record,
    read_records,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, query, collect_sorted, utc

PAGE = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-01-02T03:04:05Z",
    "WARC-Target-URI": "https://example.org/",
    "WARC-Block-Digest": "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N",
}
RECORD = format_record(HEADERS, b"hello")
zstd_compress = zstandard.ZstdCompressor(write_checksum=True).compress


def page_table(rows) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(PAGE.names, row)) for row in rows], PAGE)


def read_payloads_or_errors(content: bytes, max_bytes: int = 2**20) -> list:
    return [
        record.error or record.payload
        for record in read_records(io.BytesIO(content), max_bytes)
    ]


def test_sample_pages(spark, sample):
    assert_same_rows(
        plans.archived_pages(spark, sample), query(sample, plans.ARCHIVED_PAGES_SQL)
    )


@pytest.mark.parametrize("filled", [True, False])
def test_revisits_edge_case_pages_and_empty_input(spark, tmp_path, filled):
    bodies = (
        ["é" * 50] * 3
        + ["a" * 99] * 2
        + [None, "", "\r\n\r\nWARC/1.1\r\n", generate_text(1, 200_000)]
    )
    rows = [
        (9 - n, [None, "http://x/\r\nA: é b"][n % 2], body)
        for n, body in enumerate(bodies)
    ]
    rows += [rows[0], rows[2], (None, "", "no id")]
    pq.write_table(page_table(rows if filled else []), tmp_path / "pages.parquet")
    input_dir = str(tmp_path)
    assert_same_rows(
        plans.archived_pages(spark, input_dir),
        query(input_dir, plans.ARCHIVED_PAGES_SQL),
    )


def test_archives_rotate_share_a_dictionary_and_round_trip(spark, tmp_path):
    pages = [
        (n, f"https://example.org/{n}", f"<p>{generate_text(n % 200, 80)}</p>")
        for n in range(300)
    ]
    pages_df = with_conflicting_columns(spark, page_table(pages))
    output_dir = tmp_path / "a b+100%"
    files_df = warc.write_archives(
        pages_df, str(output_dir), utc("2024-01-02"), archive_bytes=40_000
    )
    archives = list(Path(output_dir).glob("*.warc.zst"))
    assert files_df.count() == len(archives) > 3
    assert {file.read_bytes()[:4] for file in archives} == {
        struct.pack("<I", DICTIONARY_FRAME_MAGIC)
    }
    records_df = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    resolved_df = warc.resolve_revisits(records_df, "payload").selectExpr(
        "int(headers['warc-page-id'])",
        "headers['warc-target-uri']",
        "string(coalesce(original.payload, payload))",
        "length(payload) = 0",
    )
    assert collect_sorted(resolved_df) == [(*page, page[0] >= 200) for page in pages]


@pytest.mark.parametrize("compressed", [True, False])
def test_loads_dictionary_and_ignores_other_skippable_frames(compressed):
    samples = [
        format_record(HEADERS, generate_text(n, 30).encode()) for n in range(200)
    ]
    dictionary = zstandard.train_dictionary(2048, samples, k=64, d=8)
    dictionary_bytes = dictionary.as_bytes()
    uncompressed_frame = (
        struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(dictionary_bytes))
        + dictionary_bytes
    )
    dictionary_frame = (
        build_dictionary_frame(dictionary_bytes) if compressed else uncompressed_frame
    )
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    skippable_frame = struct.pack("<II", 0x184D2A50, 2) + b"hi"
    assert (
        read_payloads_or_errors(dictionary_frame + frame + skippable_frame + frame)
        == [b"hello"] * 2
    )
    assert "ictionary" in read_payloads_or_errors(frame)[0]


@pytest.mark.parametrize(
    "old, new, error",
    [
        (b"WARC/1.1", b"WARC/9", "unknown version"),
        (b"Length: 5", b"Length: 4", "content-length does not match the block"),
        (b"Length: 5", b"Length: 50", "content-length does not match the block"),
        (b"Length: 5", b"Length: -5", "bad content-length"),
        (
            b"hello\r\n\r\n",
            b"hello\r\n\r\n" + RECORD,
            "content-length does not match the block",
        ),
        (b"WARC-Date", b"WARC-Day", "missing warc-date"),
        (b"WARC-Target-URI", b"X", "missing warc-target-uri"),
        (b"resource", b"revisit", "missing warc-profile"),
        (b"WARC-Date", b"warc-type", "repeated warc-type"),
        (b"05Z", b"05", "bad warc-date"),
        (b"WARC-Type:", b"WARC Type:", "bad header line"),
        (b"hello", b"jello", "wrong warc-block-digest"),
    ],
)
def test_reports_malformed_record_between_valid_records(old, new, error):
    content = (
        zstd_compress(RECORD)
        + zstd_compress(RECORD.replace(old, new))
        + zstd_compress(RECORD)
    )
    assert read_payloads_or_errors(content) == [b"hello", f"record: {error}", b"hello"]


def test_corrupt_truncated_and_oversized_frames():
    frame = zstd_compress(RECORD)
    rng = random.Random(0)
    assert read_payloads_or_errors(b"") == []
    for offset in range(len(frame)):
        corrupt_frame = (
            frame[:offset]
            + bytes([frame[offset] ^ rng.randint(1, 255)])
            + frame[offset + 1 :]
        )
        actual = read_payloads_or_errors(frame + corrupt_frame + frame)
        assert actual[0] == actual[-1] == b"hello" and len(actual) == 3
        assert [
            type(result)
            for result in read_payloads_or_errors(frame + frame[: offset or 1])
        ] == [bytes, str]
    assert read_payloads_or_errors(zstd_compress(bytes(10**7)) + frame, 1000) == [
        "frame: larger than 1000 bytes",
        b"hello",
    ]
