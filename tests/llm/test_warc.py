"""Tests for WARC archives: on-disk format, round trips and rejection of invalid input."""

import gzip
import io
import tracemalloc
import zlib
from datetime import UTC, datetime
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.errors import PythonException

from anteroom.llm import queries, warc
from tests.llm.made_up import (
    collect_sorted_by_id,
    pages,
    generate_text,
    load_sample_rows,
)

BODY = "é" * 50
# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
ROWS = [
    (7, "http://a.example/", BODY),
    (3, "http://b.example/ü ?q=<1>", BODY),
    (None, "http://c.example/", BODY),
    (1, "http://d.example/\r\nWARC-Type: revisit", "x" * 99),
    (2, None, "x" * 99),
    (4, "http://e.example/", None),
    (5, "http://f.example/", ""),
    (6, "http://g.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (8, "http://h.example/", generate_text(1, 20_000)),
]


def paths(spark, *files):
    return spark.createDataFrame([(str(file),) for file in files], "path string")


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "with space"
    chunks_df = warc.chunk_pages(pages(spark, ROWS), chunk_bytes=999)
    captured_at = datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)
    archives_df = warc.write_archives(
        chunks_df, str(output_dir), captured_at=captured_at, archive_bytes=900
    )
    return output_dir, archives_df


def test_payloads_are_read_in_chunks_with_running_digests(archived):
    chunks_df = warc.read_archives(archived[1], chunk_bytes=4096).where(
        "record_type = 'response'"
    )
    sorted_chunks = chunks_df.orderBy("page_id", "chunk_no").collect()
    payloads = {}
    for page_id, page_chunks in groupby(sorted_chunks, lambda chunk: chunk.page_id):
        payload = b""
        for index, chunk in enumerate(page_chunks):
            payload += chunk.data
            assert (chunk.chunk_no, chunk.bytes_so_far) == (index, len(payload))
            assert chunk.digest_so_far == sha256(payload).hexdigest()
            assert len(chunk.data) == 4096 or chunk.is_last
        payloads[page_id] = payload.decode()
    responses = [row for row in ROWS if row[0] not in (7, None)]
    assert payloads == {page_id: html or "" for page_id, _, html in responses}


def test_revisits_resolve_to_lowest_page_id_with_same_payload(archived, as_if_large):
    resolved = warc.resolve_payloads(warc.read_archives(archived[1])).collect()
    rows_by_id = {row.page_id: row for row in resolved}
    assert len(resolved) == len(ROWS)
    for page_id, _, html in ROWS:
        row, payload = rows_by_id[page_id], (html or "").encode()
        expected = ("revisit", 3) if page_id in (7, None) else ("response", None)
        assert (row.record_type, row.original_page_id) == expected
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == sha256(payload).hexdigest()
    assert (rows_by_id[3].url, rows_by_id[2].url) == (
        "http://b.example/%C3%BC%20?q=%3C1%3E",
        "about:blank",
    )


def test_files_contain_one_well_formed_record_per_gzip_member(archived):
    output_dir, archives_df = archived
    record_types = []
    for file in output_dir.iterdir():
        for index, record in enumerate(iter_gzip_members(file.read_bytes())):
            header, _, block = record.partition(b"\r\n\r\n")
            version, *lines = header.decode("ascii").split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (version, fields["WARC-Date"]) == (
                "WARC/1.1",
                "2026-01-02T03:04:05Z",
            )
            assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            assert (fields["WARC-Type"] == "warcinfo") == (index == 0)
            assert (fields["WARC-Type"] == "revisit") == ("WARC-Refers-To" in fields)
            record_types.append(fields["WARC-Type"])
    assert record_types.count("warcinfo") == archives_df.count() > 3
    assert (record_types.count("response"), record_types.count("revisit")) == (7, 2)


def test_handles_duplicate_ids_and_rows_conflicting_columns_and_empty_input(
    spark, tmp_path
):
    pages_df = pages(
        spark, [(1, "a", BODY), (1, "b", BODY), (2, "c", BODY), (2, "c", BODY)]
    )
    pages_df = pages_df.selectExpr(
        "*", "1 payload", "2 record_id", "3 chunk_no", "4 original"
    )
    for input_df, expected_types in (
        (pages_df, ["response"] + ["revisit"] * 3),
        (pages_df.limit(0), []),
    ):
        archives_df = warc.write_archives(warc.chunk_pages(input_df), str(tmp_path))
        resolved = warc.resolve_payloads(warc.read_archives(archives_df)).collect()
        assert sorted(row.record_type for row in resolved) == expected_types
        assert all(row.payload_bytes == 100 for row in resolved)


@pytest.mark.parametrize("lost", [1, 3])
def test_write_rejects_record_with_missing_chunk(spark, tmp_path, lost):
    chunks_df = warc.chunk_pages(pages(spark, ROWS[:1]), chunk_bytes=30).where(
        f"chunk_no != {lost}"
    )
    with pytest.raises(PythonException, match="missing or out of order|do not add up"):
        warc.write_archives(chunks_df, str(tmp_path))


def test_reads_third_party_files_and_rejects_corrupted_files(spark, tmp_path):
    # A synthetic record and two deliberately corrupted copies of it.
    digest = sha256(b"hello").hexdigest()
    record = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Payload-Digest: sha256:{digest}\r\n"
        "Content-Length: 5\r\n\r\nhello\r\n\r\n"
    ).encode()
    (tmp_path / "plain.warc").write_bytes(record)
    (tmp_path / "solid.warc.gz").write_bytes(gzip.compress(record * 2))
    valid_df = warc.read_archives(paths(spark, *tmp_path.iterdir()))
    assert (
        valid_df.select("record_type", "data").collect() == [("resource", b"hello")] * 3
    )

    for corrupted, error in (
        (record[:-6], "cut off"),
        (record.replace(b"llo", b"LLO"), "digest"),
    ):
        (tmp_path / "damaged.warc").write_bytes(corrupted)
        with pytest.raises(PythonException, match=error):
            warc.read_archives(paths(spark, tmp_path / "damaged.warc")).collect()


def test_large_record_is_read_with_bounded_memory():
    size = 50_000_000
    stream = io.BytesIO(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % size + bytes(size))
    tracemalloc.start()
    batches = warc._batch_chunks(warc._read_records(stream, warc.CHUNK_BYTES))
    bytes_read = sum(len(data) for batch in batches for data in batch["data"])
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak_memory < size / 10


def test_warc_round_trip_query_on_sample_data(spark, sample_dir):
    payloads = [
        (row["page_id"], row["html"].encode())
        for row in load_sample_rows(sample_dir, "pages")
    ]
    assert collect_sorted_by_id(queries.warc_round_trip(spark, sample_dir)) == [
        (page_id, len(payload), sha256(payload).hexdigest(), "response", None)
        for page_id, payload in payloads
    ]
