"""Write and read WARC 1.1 archives as a DataFrame of payload chunks.

A record consists of the rows sharing a ``record_id``, ordered by ``chunk_no``. Each row holds a
slice of the payload in ``data``, plus the record's ``record_type``, ``page_id``, ``url``,
``payload_bytes``, ``payload_digest`` and, for a revisit, the original's ID in ``refers_to``.
Writers and readers stream the rows and hash them incrementally, so neither buffers a whole record.

Executors open the archives with PyArrow, on any filesystem it supports. Each task attempt uses
unique file names and only successful tasks report their files, so the manifest returned by
``write_archives`` covers each record exactly once, even when tasks are retried.
"""

import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from anteroom.llm import corpus
from anteroom.llm.tasks import SLICE_BYTES, Columns, map_batches
from anteroom.operators.joins import lookup
from anteroom.sources import files

CHUNK_BYTES = 2**16
ARCHIVE_BYTES = 2**27

# The WARC profile URI for a revisit record with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_URI_SAFE = punctuation.translate(str.maketrans("", "", '<>"'))
_MAX_HEADER_LINE = 2**24
_ROW_OVERHEAD = 512
_READ_CHUNKS_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, payload_bytes long, "
    "payload_digest string, refers_to string, chunk_no long, data binary, bytes_so_far long, "
    "digest_so_far string, is_last boolean"
)


def chunk_pages(
    pages: DataFrame, *, chunk_bytes: int = CHUNK_BYTES, min_revisit_bytes: int = 100
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` into the chunks of one WARC record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes
    a response, and the others become revisits of it, each with one empty chunk.

    Null HTML is treated as an empty payload, and large payloads are split. Null IDs sort last, and
    ties are broken by record ID, which is derived from all three columns. Duplicate rows therefore
    produce the same record again. Empty input produces no chunks. Other columns are ignored.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    record_hash = md5(to_json(struct("page_id", "url", "payload_digest")))
    uuid_format = ("(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>")
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    records = (
        pages.select(col("page_id").cast("long"), "url", payload)
        .withColumn("payload_bytes", length("payload").cast("long"))
        .withColumn("payload_digest", sha2("payload", 256))
        .withColumn("record_id", regexp_replace(record_hash, *uuid_format))
    )
    first_record_id = F.min(struct(isnull("page_id"), "page_id", "record_id"))[
        "record_id"
    ]
    originals = corpus.written(
        records.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(first_record_id.alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = lookup(
        records, originals, "payload_digest", spread_by="record_id"
    ).withColumn("refers_to", nullif("original", "record_id"))
    is_response = isnull("refers_to")
    n_chunks = when(is_response, ceil(col("payload_bytes") / chunk_bytes))
    last_chunk_no = greatest(n_chunks - 1, lit(0))
    data = substring("payload", col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    return joined.withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk_no))
    ).select(
        "record_id",
        when(is_response, "response").otherwise("revisit").alias("record_type"),
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "chunk_no",
        when(is_response, data).otherwise(lit(b"")).alias("data"),
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write new ``.warc.gz`` files, and return their ``path``, ``n_records`` and ``n_bytes``.

    Each record is a separate gzip member, and a file rolls over after the record that brings it to
    ``archive_bytes``. A record's chunks must be contiguous and ordered within a partition, as
    produced by ``chunk_pages``, and must match its digest. A null URL becomes ``about:blank``.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    folder = files.qualify_path(chunks.sparkSession, folder)
    write = partial(_write_files, folder=folder, date=date, archive_bytes=archive_bytes)
    return corpus.written(
        map_batches(chunks, write, "path string, n_records long, n_bytes long")
    )


def read_archives(archives: DataFrame, *, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all records from the gzipped or plain files in the ``path`` column as chunks.

    Each chunk also has the cumulative payload size ``bytes_so_far``, the running SHA-256
    ``digest_so_far``, and ``is_last``. HTTP headers are not part of the payload. Reading fails if a
    file is truncated or a payload does not match a hexadecimal SHA-256 declared in its header.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    paths = archives.select("path").repartition(max(archives.count(), 1))
    return map_batches(
        paths, partial(_read_files, chunk_bytes=chunk_bytes), _READ_CHUNKS_SCHEMA
    )


def resolve_payloads(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with its payload size and digest.

    A revisit takes both from the response it refers to, along with that response's page ID as
    ``original_page_id``. All three are null if the response is not in ``chunks``.
    """
    last_chunks = chunks.where("is_last AND record_type IN ('response', 'revisit')")
    records = corpus.written(
        last_chunks.drop("data", "payload_bytes", "payload_digest")
    )
    record_cols = ["record_id", "record_type", "page_id", "url"]
    payload_cols = [
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
    ]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").select(
        *record_cols, "refers_to"
    )
    originals = responses.dropDuplicates(["record_id"]).select(
        col("record_id").alias("refers_to"),
        *payload_cols,
        col("page_id").alias("original_page_id"),
    )
    resolved = lookup(revisits, originals, "refers_to", spread_by="record_id").drop(
        "refers_to"
    )
    return responses.select(*record_cols, *payload_cols).unionByName(
        resolved, allowMissingColumns=True
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[Columns]:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    fs, fs_folder = _resolve_filesystem(folder)
    for first_in_file in chunks:
        filename = f"{uuid4().hex}.warc.gz"
        fs.create_dir(fs_folder)
        with fs.open_output_stream(
            f"{fs_folder}/{filename}", None, SLICE_BYTES
        ) as sink:
            _write_member(sink, _build_warcinfo(filename, date))
            for n_records, first_in_record in enumerate(
                chain([first_in_file], chunks), 1
            ):
                _write_member(sink, _serialize_record(first_in_record, chunks, date))
                if sink.tell() >= archive_bytes:
                    break
            n_bytes = sink.tell()
        yield {
            "path": [f"{folder}/{filename}"],
            "n_records": [n_records],
            "n_bytes": [n_bytes],
        }


def _write_member(sink: BinaryIO, parts: Iterable[bytes]) -> None:
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)
    for part in chain(parts, [b"\r\n\r\n"]):
        sink.write(compressor.compress(part))
    sink.write(compressor.flush())


def _build_warcinfo(filename: str, date: str) -> list[bytes]:
    block = b"software: anteroom\r\nformat: WARC File Format 1.1\r\n"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
        "Content-Length": len(block),
    }
    return [_format_header("WARC/1.1", fields), block]


def _serialize_record(
    first_chunk: dict, remaining_chunks: Iterator[dict], date: str
) -> Iterator[bytes]:
    """Yield a record's headers and payload, consuming only its own ``remaining_chunks``."""
    is_revisit = first_chunk["record_type"] == "revisit"
    remaining_bytes = 0 if is_revisit else first_chunk["payload_bytes"]
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": first_chunk["payload_bytes"],
        },
    )
    fields = {
        "WARC-Type": first_chunk["record_type"],
        "WARC-Record-ID": first_chunk["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(first_chunk["url"] or "about:blank", _URI_SAFE),
        "WARC-Payload-Digest": f"sha256:{first_chunk['payload_digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": first_chunk["refers_to"],
        "Page-ID": first_chunk["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http_header) + remaining_bytes,
    }
    yield _format_header("WARC/1.1", fields) + http_header

    digest = sha256()
    for chunk_no, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            raise ValueError(
                f"Chunk {chunk_no} of {first_chunk['record_id']} is missing or out of order"
            )
        digest.update(chunk["data"])
        yield chunk["data"]
        if (remaining_bytes := remaining_bytes - len(chunk["data"])) <= 0:
            break
    if remaining_bytes or not (
        is_revisit or digest.hexdigest() == first_chunk["payload_digest"]
    ):
        raise ValueError(
            f"The chunks of {first_chunk['record_id']} do not add up to its payload"
        )


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _read_files(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[Columns]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = _resolve_filesystem(path)
        with fs.open_input_stream(fs_path) as source:
            yield from _batch_chunks(
                _read_records(io.BufferedReader(source, CHUNK_BYTES), chunk_bytes)
            )


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    while line := stream.readline(_MAX_HEADER_LINE):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot begin with {line[:40]!r}")
        fields, _ = _read_fields(stream, _MAX_HEADER_LINE)
        size = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            size -= _read_fields(stream, size)[1]
        digest_match = re.fullmatch(
            "sha256:([0-9a-f]{64})", fields.get("warc-payload-digest", "")
        )
        record = {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "url": fields.get("warc-target-uri"),
            "payload_bytes": size,
            "payload_digest": digest_match and digest_match[1],
            "refers_to": fields.get("warc-refers-to"),
        }
        yield from _read_payload(stream, record, chunk_bytes)


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse header fields up to the next blank line; return them and the number of bytes read."""
    fields, bytes_read = {}, 0
    while line := stream.readline(min(max_bytes - bytes_read, _MAX_HEADER_LINE)):
        bytes_read += len(line)
        if line.isspace():
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields, bytes_read


def _read_payload(stream: BinaryIO, record: dict, chunk_bytes: int) -> Iterator[dict]:
    size, digest = record["payload_bytes"], sha256()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        if len(data := stream.read(end - start)) < end - start:
            raise ValueError(f"Record {record['record_id']} is cut off")
        digest.update(data)
        yield record | {
            "chunk_no": chunk_no,
            "data": data,
            "bytes_so_far": end,
            "digest_so_far": digest.hexdigest(),
            "is_last": end == size,
        }
    expected_digest = record["payload_digest"]
    if (
        expected_digest
        and record["record_type"] != "revisit"
        and expected_digest != digest.hexdigest()
    ):
        raise ValueError(
            f"The payload of {record['record_id']} does not have its stated digest"
        )


def _batch_chunks(chunks: Iterator[dict]) -> Iterator[Columns]:
    for first_chunk in chunks:
        batch, batch_bytes = [first_chunk], len(first_chunk["data"])
        while batch_bytes < SLICE_BYTES and (chunk := next(chunks, None)):
            batch.append(chunk)
            batch_bytes += len(chunk["data"]) + _ROW_OVERHEAD
        yield {name: [chunk[name] for chunk in batch] for name in first_chunk}


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and a path within it."""
    if path.startswith("/"):
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), ":/@"))
