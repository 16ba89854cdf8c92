from __future__ import annotations

import gzip
from hashlib import sha256

import pytest

from landfall.llm import queries, warc
from landfall.operators.bags import create_literal_df
from tests.llm.corpus import (
    read_fixture_rows,
    generate_text,
    add_colliding_columns,
    write_corpus,
)
from tests.support import assert_rows


def make_warc_record(payload: bytes, declared: int | None = None) -> bytes:
    length = declared or len(payload)
    header = f"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: {length}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


# Synthetic payloads that mimic WARC records, creating false boundaries for a reader starting mid-file.
DECOYS = (
    make_warc_record(b"inner") * 30
    + make_warc_record(b"", declared=10**12)
    + b"WARC/1.1\r\n" * 5
).decode()
EDGE_CASE_PAGES = [
    (5, "http://a.example/", "x" * 100),
    (3, None, "x" * 100),
    (3, None, "x" * 100),
    (None, "http://b.example/\r\nContent-Length: 1\r\n\r\n", "x" * 100),
    *((n, "u", "é" * 50) for n in (6, 7)),
    *((n, "u", "y" * 99) for n in (8, 9)),
    (10, "u", None),
    (10, "u", ""),
    (11, "u", DECOYS),
    (12, "u", generate_text(0, 300_000)),
]


@pytest.mark.parametrize("kind", ["ordinary", "odd", "empty"])
def test_round_trip_preserves_all_pages(spark, tmp_path, kind):
    pages = {
        "ordinary": read_fixture_rows("pages"),
        "odd": EDGE_CASE_PAGES,
        "empty": [],
    }[kind]
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 100 and original_id != page_id
        record_fields = ("revisit", original_id) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *record_fields)
        )
    assert_rows(
        queries.warc_round_trip(spark, write_corpus(tmp_path, pages=pages)), expected
    )


@pytest.mark.parametrize("compress", [False, True])
def test_small_byte_ranges_ignore_false_record_boundaries(spark, tmp_path, compress):
    # The last fake record ends at the same offset as its enclosing record, so their record chains merge.
    fake_records = f"\r\n\r\n{DECOYS}{make_warc_record(b'').decode()[:-4]}"
    pages = [(n, f"http://{n}.example/", f"{n % 7}{fake_records}") for n in range(20)]
    pages_df = create_literal_df(spark, pages, "page_id long, url string, html string")
    archive_dir = f"{tmp_path}/100% [odd] name"
    assert (
        warc.write_archives(
            add_colliding_columns(pages_df, "payload").coalesce(2),
            archive_dir,
            compress,
        )
        == 20
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir)
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, range_bytes=1_500), "payload"
    )
    assert (
        records_df.filter("record_type = 'revisit' AND length(payload) = 0").count()
        == 13
    )
    html_expr = "string(coalesce(original.payload, payload))"
    assert_rows(records_df.selectExpr("page_id", "url", html_expr), pages)


def test_nested_compressed_archives_are_read_as_payload(spark, tmp_path):
    payloads = [gzip.compress(make_warc_record(bytes([n, 255]))) * 9 for n in range(3)]
    members = [
        gzip.compress(make_warc_record(payload), compresslevel=0)
        for payload in payloads
    ]
    (tmp_path / "nested.warc.gz").write_bytes(b"".join(members))
    records_df = warc.read_archives(spark, str(tmp_path), range_bytes=700)
    expected = [(n * len(members[0]), payload) for n, payload in enumerate(payloads)]
    assert_rows(records_df.select("offset", "payload"), expected)


def test_truncated_file_raises_if_strict_else_returns_complete_records(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"whole") + make_warc_record(DECOYS.encode())[:-20]
    )
    with pytest.raises(
        warc.ArchiveError,
        match=f"cut.warc .* at byte {len(make_warc_record(b'whole'))}",
    ):
        warc.read_archives(spark, str(tmp_path))
    recovered_df = warc.read_archives(spark, str(tmp_path), strict=False)
    assert_rows(recovered_df.select("payload"), [(b"whole",)])
