"""Test WARC archives with round-trip and byte-level checks. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pytest

from gridweather.llm import queries, statements, warc
from tests.comparing import collect_sorted_rows, snapshot_dir
from tests.llm.corpus import (
    read_snapshot_rows,
    query_snapshot,
    table,
    with_clashing_columns,
)

SCHEMA = "page_id long, url string, html string"
THIRD_PARTY_ARCHIVE = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: 4\r\n\r\n"
    b"a: b\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:b>\r\n"
    b"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: 24\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\nhello\r\n\r\n"
)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_pages(rows, min_bytes=0):
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    canonical_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    pages = []
    for page_id, payload in sorted(payloads.items()):
        is_revisit = canonical_ids[payload] != page_id and len(payload) >= min_bytes
        type_and_reference = (
            ("revisit", canonical_ids[payload]) if is_revisit else ("response", None)
        )
        pages.append(
            (page_id, len(payload), digest(payload), *type_and_reference, True)
        )
    return pages


def round_trip(pages_df, output_dir, **options):
    archives = warc.write_archives(
        warc.pages_to_chunks(pages_df, **options), str(output_dir)
    )
    return warc.resolve_archived_pages(warc.read_chunks(archives))


def test_snapshot_round_trip_preserves_pages(spark):
    pages = collect_sorted_rows(
        queries.run_archive_round_trip(spark, snapshot_dir("sf0.01"))
    )

    assert pages == expected_pages(
        read_snapshot_rows("pages", "page_id", "url", "html")
    )
    assert pages == query_snapshot(statements.ARCHIVED_PAGES_SQL, "pages")


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_duplicate_payloads_refer_to_max_page_id_regardless_of_content(
    spark, tmp_path, min_bytes
):
    rows = [
        (i, f"http://example.com/{i}", ["same", "équal", None, ""][i % 4])
        for i in range(-4, 40)
    ]
    rows += [
        (50, "a\r\n\r\nWARC/1.1 é", THIRD_PARTY_ARCHIVE.decode()),
        (51, None, "€\0" * 300_000),
    ]
    pages_df = with_clashing_columns(table(spark, [*rows, rows[0], rows[-1]], SCHEMA))

    result_df = round_trip(
        pages_df, tmp_path / "a b%", min_revisit_bytes=min_bytes, chunk_bytes=1001
    )

    assert collect_sorted_rows(result_df) == expected_pages(rows, min_bytes)


def test_pages_are_chunked_before_shuffle(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    rows = [(1, "u", "abcdefghij"), (2, "u", "abcdefghij"), (2, "u", "abcdefghij")]

    chunks_df = warc.pages_to_chunks(table(spark, rows, SCHEMA), chunk_bytes=4)

    node = chunks_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    shuffled_columns = set(node.schema().fieldNames())
    assert {"chunk_number", "data"} <= shuffled_columns and not {
        "html",
        "payload",
    } & shuffled_columns
    expected = [(1, 0, b""), (2, 0, b"abcd"), (2, 1, b"efgh"), (2, 2, b"ij")]
    assert collect_sorted_rows(chunks_df, "page_id", "chunk_number", "data") == expected


def test_null_page_id_is_treated_as_smallest(spark, tmp_path):
    result_df = round_trip(
        table(spark, [(None, "u", "x"), (-9, "u", "x")], SCHEMA), tmp_path
    )

    assert collect_sorted_rows(result_df, "page_id", "refers_to") == [
        (None, -9),
        (-9, None),
    ]


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert round_trip(table(spark, [], SCHEMA), tmp_path).isEmpty()
    assert not list(tmp_path.iterdir())


def test_written_record_conforms_to_warc_spec(spark, tmp_path):
    chunks_df = warc.pages_to_chunks(
        table(spark, [(7, "http://example.com/a b", "é")], SCHEMA)
    )

    warc.write_archives(chunks_df, str(tmp_path), datetime(2024, 5, 6, tzinfo=UTC))

    (archive,) = tmp_path.iterdir()
    header, block = gzip.decompress(archive.read_bytes()).split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2024-05-06T00:00:00Z")
    assert fields["WARC-Target-URI"] == "http://example.com/a%20b"
    assert fields["WARC-Payload-Digest"] == "sha1:" + digest("é".encode())
    assert int(fields["Content-Length"]) == len(block) - 4
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        "\r\n\r\né\r\n\r\n".encode()
    )


def test_third_party_archive_chunks_include_running_digest(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(THIRD_PARTY_ARCHIVE)
    (tmp_path / "notes.txt").write_text("no archive")

    chunks_df = warc.read_chunks(
        warc.list_archives(spark, str(tmp_path)), chunk_bytes=4
    )

    assert collect_sorted_rows(
        chunks_df, "record_id", "chunk_number", "is_last", "data", "digest_so_far"
    ) == [
        ("<urn:a>", 0, True, b"a: b", digest(b"a: b")),
        ("<urn:b>", 0, False, b"hell", digest(b"hell")),
        ("<urn:b>", 1, True, b"o", digest(b"hello")),
    ]


@pytest.mark.parametrize(
    "damaged",
    [
        THIRD_PARTY_ARCHIVE[:30],
        THIRD_PARTY_ARCHIVE[:-7],
        THIRD_PARTY_ARCHIVE[:-2],
        THIRD_PARTY_ARCHIVE[1:],
    ],
)
def test_rejects_corrupt_archive(damaged):
    with pytest.raises(warc.MalformedArchiveError):
        list(warc.read_records(io.BytesIO(damaged), 4))


def make_chunks(data, chunk_numbers, payload_bytes):
    metadata = {
        "record_id": "<urn:x>",
        "page_id": 1,
        "url": "u",
        "refers_to_record": None,
        "sha1": b"",
    }
    return (
        metadata | {"payload_bytes": payload_bytes, "chunk_number": n, "data": data}
        for n in chunk_numbers
    )


@pytest.mark.parametrize("numbers", [[1, 0], [0]])
def test_rejects_missing_or_out_of_order_chunks(numbers):
    with pytest.raises(warc.MalformedArchiveError):
        warc.write_records(
            make_chunks(b"ab", numbers, 4), io.BytesIO(), "2024-05-06T00:00:00Z"
        )


def test_streams_records_with_bounded_memory():
    data = b"x" * 2**16
    n_chunks = 1024
    archive = io.BytesIO()
    tracemalloc.start()

    warc.write_records(
        make_chunks(data, range(n_chunks), len(data) * n_chunks), archive, "2024"
    )
    archive.seek(0)
    bytes_read = max(
        c["bytes_so_far"] for c in warc.read_records(gzip.open(archive), len(data))
    )

    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == 2**26 and peak_memory < 2**22
