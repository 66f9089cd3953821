"""Read and write WARC 1.1 archives as a table of payload chunks.

A record has one row per ``chunk_bytes`` of payload, keyed by (record_id, chunk_number). The writer
and reader stream these rows, so neither buffers a whole record. Each row read includes the running
length and SHA-1 of the payload, so a record's last row has the values for the full payload.

Archives contain one gzip member per record. Tasks open them through Arrow filesystems because
Spark's built-in sources can only load a binary file in full.
"""

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridweather.errors import GridWeatherError
from gridweather.llm.frames import div, let, require, materialise
from gridweather.runtime import get_parallelism
from gridweather.sources.folders import Folder, literally
from gridweather.sources.named_files import resolve_filesystem, require_arrow_uri

CHUNK_BYTES = 2**16

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_number": pa.int64(),
        "is_last": pa.bool_(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "declared_digest": pa.string(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "data": pa.binary(),
    }
)

# The WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END_OF_RECORD = b"\r\n\r\n"
# Percent-encode spaces and control characters in URLs to prevent header injection.
_URI_ESCAPES = {code: f"%{code:02X}" for code in [*range(0x21), 0x7F]}
_BATCH_BYTES = 2**22
_MAX_LINE_BYTES = 2**24


class MalformedArchiveError(GridWeatherError):
    """Raised when an archive, or a chunk table being written to one, is truncated or out of order."""


def pages_to_chunks(
    pages: DataFrame, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert (page_id, url, html) rows to the chunk table expected by :func:`write_archives`.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response and the others become revisits with no payload. A null html is treated as
    empty, a null url becomes ``about:blank`` and a null id sorts first. Rows that match on all three
    columns produce one record. Other columns are ignored.

    Pages are hashed and chunked map-side, because the digest must precede the payload in the archive.
    Payloads are shuffled and sorted only as chunks.
    """
    require(chunk_bytes >= 1, "a chunk needs at least one byte")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.coalesce("url", F.lit("about:blank"))
    records = (
        pages.select(
            F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
        )
        .withColumns(
            {"content": F.sha2("payload", 256), "payload_bytes": F.length("payload")}
        )
        .withColumn(
            "record_id",
            _make_record_id(F.to_json(F.struct("page_id", "url", "content"))),
        )
    )
    revisit_candidates = records.where(F.col("payload_bytes") >= min_revisit_bytes)
    revisits = _find_revisits(
        materialise(revisit_candidates.select("record_id", "page_id", "content"))
    )

    def split_payload(payload_column: Column) -> Column:
        chunk_numbers = F.sequence(
            F.lit(0),
            div(F.greatest(F.length(payload_column) - 1, F.lit(0)), chunk_bytes),
        )
        starts = F.transform(
            chunk_numbers,
            lambda chunk_number: (chunk_number * chunk_bytes + 1).cast("int"),
        )
        return F.transform(
            starts, lambda start: payload_column.substr(start, F.lit(chunk_bytes))
        )

    chunks = (
        records.withColumn("sha1", F.unhex(F.sha1("payload")))
        .select(
            "*",
            F.posexplode(let(F.col("payload"), split_payload)).alias(
                "chunk_number", "data"
            ),
        )
        .drop("content", "payload")
    )
    is_response = F.col("refers_to_record").isNull()
    return (
        chunks.repartition("record_id")
        .dropDuplicates(["record_id", "chunk_number"])
        .join(revisits.hint("merge"), "record_id", "left")
        .where(is_response | (F.col("chunk_number") == 0))
        .withColumn("data", F.when(is_response, F.col("data")).otherwise(F.lit(b"")))
        .sortWithinPartitions("record_id", "chunk_number")
    )


def write_archives(
    chunks: DataFrame, folder: str, date: datetime | None = None
) -> DataFrame:
    """Write each partition of chunks as a new archive in ``folder``; return (path, records).

    A record's chunks must be contiguous and in order. Each archive is written to a temporary file and
    renamed once complete. A retried task writes to the same final path, so no record is duplicated.
    """
    target = Folder(chunks.sparkSession, folder)
    target.create()
    uri = require_arrow_uri(target)
    run_id = uuid.uuid4().hex[:12]
    written_at = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        filesystem, root = resolve_filesystem(uri)
        task = TaskContext.get()
        filename = f"{run_id}-{task.partitionId():06}.warc.gz"
        temp_path = f"{root}/.{filename}.{task.taskAttemptId()}"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as archive:
            n_records = write_records(chain([first_row], rows), archive, written_at)
        filesystem.move(temp_path, f"{root}/{filename}")
        yield pa.record_batch({"path": [f"{uri}/{filename}"], "records": [n_records]})

    return materialise(chunks.mapInArrow(write_partition, "path string, records long"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every uncompressed or gzipped archive in a folder."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    return spark.read.load(literally(folder), "binaryFile", **options).select("path")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the archive at each ``path`` into ``CHUNK_SCHEMA`` rows.

    The payload is the raw HTTP body, or the whole content block for a non-HTTP record. An empty
    payload produces one chunk. A truncated archive fails the job.
    """
    require(chunk_bytes >= 1, "a chunk needs at least one byte")

    def read_archive(path: str) -> Iterator[dict]:
        filesystem, file_path = resolve_filesystem(path)
        with filesystem.open_input_stream(file_path, compression="detect") as archive:
            yield from read_records(io.BufferedReader(archive, 2**18), chunk_bytes)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_record_batches(
            chunk for row in _iter_rows(batches) for chunk in read_archive(row["path"])
        )

    paths = archives.select("path").repartition(
        get_parallelism(archives.sparkSession), "path"
    )
    return paths.mapInArrow(read_partition, from_arrow_schema(CHUNK_SCHEMA))


def resolve_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with its resolved payload length and digest.

    Both are computed from the response's bytes, and are null for a revisit whose response is missing.
    ``digest_ok`` indicates whether the digest in the record's own header matches the computed one.
    """
    last_chunks = materialise(
        chunks.where("is_last AND record_type IN ('response', 'revisit')").drop("data")
    )
    responses = last_chunks.where("record_type = 'response'").select(
        F.col("record_id").alias("holder"),
        F.col("page_id").alias("holder_page"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
    )
    is_revisit = F.col("record_type") == "revisit"
    response_id = F.when(is_revisit, F.col("refers_to_record")).otherwise(
        F.col("record_id")
    )
    digest_matches = F.col("declared_digest") == F.concat(
        F.lit("sha1:"), "payload_digest"
    )
    return (
        last_chunks.withColumn("holder", response_id)
        .join(responses, "holder", "left")
        .withColumns(
            {
                "refers_to": F.when(is_revisit, F.col("holder_page")),
                "digest_ok": digest_matches,
            }
        )
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "digest_ok",
        )
    )


def write_records(chunks: Iterable[dict], archive: io.IOBase, date: str) -> int:
    """Stream chunks to an open archive and return the number of records written."""
    n_records = 0
    for record_id, record_chunks in groupby(chunks, itemgetter("record_id")):
        first_chunk = next(record_chunks)
        remaining_bytes = (
            0 if first_chunk["refers_to_record"] else first_chunk["payload_bytes"]
        )
        with gzip.GzipFile(
            "", "wb", compresslevel=1, fileobj=archive, mtime=0
        ) as member:
            member.write(_format_record_headers(first_chunk, remaining_bytes, date))
            for chunk_number, chunk in enumerate(chain([first_chunk], record_chunks)):
                if chunk["chunk_number"] != chunk_number:
                    raise MalformedArchiveError(
                        f"the chunks of {record_id} are out of order"
                    )
                remaining_bytes -= member.write(chunk["data"])
            member.write(_END_OF_RECORD)
        if remaining_bytes:
            raise MalformedArchiveError(
                f"the chunks of {record_id} do not add up to its length"
            )
        n_records += 1
    return n_records


def read_records(archive: io.BufferedIOBase, chunk_bytes: int) -> Iterator[dict]:
    """Read an open, decompressed archive chunk by chunk."""
    while version := archive.readline(_MAX_LINE_BYTES):
        if version.isspace():
            continue
        fields = _read_header_fields(archive)
        if (
            not version.startswith(b"WARC/")
            or not fields.get("content-length", "").isdigit()
        ):
            raise MalformedArchiveError(
                f"no whole record header starts with {version[:40]!r}"
            )
        remaining_bytes = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            remaining_bytes -= _skip_http_headers(archive, remaining_bytes)
        record = {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
            "page_id": int(fields["x-page-id"]) if "x-page-id" in fields else None,
            "refers_to_record": fields.get("warc-refers-to"),
            "declared_digest": fields.get("warc-payload-digest"),
        }
        yield from (
            record | chunk
            for chunk in _read_payload(archive, remaining_bytes, chunk_bytes)
        )


def _find_revisits(keys: DataFrame) -> DataFrame:
    """Return (record_id, refers_to_record) for records whose payload is stored in another record."""
    response_id = F.max(F.struct("page_id", "record_id"))["record_id"].alias(
        "refers_to_record"
    )
    content_groups = keys.groupBy("content").agg(
        response_id, F.count("*").alias("records")
    )
    duplicate_groups = materialise(content_groups.where("records > 1").drop("records"))
    revisits = keys.join(duplicate_groups, "content").where(
        "record_id != refers_to_record"
    )
    return revisits.select("record_id", "refers_to_record").distinct()


def _make_record_id(name: Column) -> Column:
    """Derive a deterministic record id from ``name``, formatted as a version 8 UUID."""
    uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _format_record_headers(chunk: dict, stored_bytes: int, date: str) -> bytes:
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": chunk["payload_bytes"],
    }
    http_headers = _format_headers("HTTP/1.1 200 OK", http_fields)
    original_record_id = chunk["refers_to_record"]
    warc_fields = {
        "WARC-Type": "revisit" if original_record_id else "response",
        "WARC-Record-ID": chunk["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": chunk["url"].translate(_URI_ESCAPES),
        "WARC-Payload-Digest": f"sha1:{_encode_base32(chunk['sha1'])}",
        "WARC-Profile": original_record_id and _REVISIT_PROFILE,
        "WARC-Refers-To": original_record_id,
        "X-Page-ID": chunk["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + stored_bytes,
    }
    return _format_headers("WARC/1.1", warc_fields) + http_headers


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _read_header_fields(archive: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, ""
    while (
        line := archive.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def _skip_http_headers(archive: io.BufferedIOBase, block_bytes: int) -> int:
    skipped_bytes = 0
    while line := archive.readline(min(block_bytes - skipped_bytes, _MAX_LINE_BYTES)):
        skipped_bytes += len(line)
        if line in (b"\r\n", b"\n"):
            break
    return skipped_bytes


def _read_payload(
    archive: io.BufferedIOBase, length: int, chunk_bytes: int
) -> Iterator[dict]:
    digest = hashlib.sha1()
    for chunk_number, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        data = archive.read(end - start)
        if len(data) < end - start:
            raise MalformedArchiveError("the archive ends inside a record")
        digest.update(data)
        yield {
            "chunk_number": chunk_number,
            "is_last": end == length,
            "bytes_so_far": end,
            "digest_so_far": _encode_base32(digest.digest()),
            "data": data,
        }
    if archive.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
        raise MalformedArchiveError("a record does not end where its length says")


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, batch.num_rows, 64):
            yield from batch.slice(offset, 64).to_pylist()


def _iter_record_batches(chunks: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += len(chunk["data"]) + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
