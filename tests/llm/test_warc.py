"""The archives here, sound and damaged, are made up for the test."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import rand

from smeltery.llm.corpus import PAGES
from smeltery.llm.page_archives import summarize_archived_pages, pages_to_chunks
from smeltery.llm.warc import (
    list_archives,
    read_chunks,
    summarize_records,
    write_archives,
)
from smeltery.llm.warc_format import Chunk, WarcError, read_archive, write_record
from tests.frames import collect_multiset, collect_by_key, make_df, collect_tuples
from tests.llm.texts import with_conflicting_columns

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n"
PAYLOAD = b"first\r\n\r\nWARC/1.0\r\n" + random.Random(1).randbytes(1000)


def sha1(data):
    return hashlib.sha1(data).hexdigest()


def record(name, block, *headers):
    lines = [
        "WARC/1.0",
        f"warc-record-id: <urn:{name}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def response(name, payload, digest_input):
    digest = base64.b32encode(hashlib.sha1(digest_input).digest()).decode()
    folded_content_type = "Content-Type: application/http;\r\n msgtype=response"
    return record(
        name,
        HTTP_HEAD + payload,
        folded_content_type,
        f"WARC-Payload-Digest: sha1:{digest}",
    )


RECORDS = [
    record("empty", b""),
    response("sound", PAYLOAD, PAYLOAD),
    response("altered", b"x", b"y"),
]
CORRUPT_RECORDS = [
    RECORDS[1][:-50],
    gzip.compress(RECORDS[1])[:-50],
    b"<html>",
    b"WARC/1.0\r\n\r\n",
]


def read_archive_chunks(data, chunk_bytes=100):
    return list(read_archive(io.BufferedReader(io.BytesIO(data)), chunk_bytes))


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_chunks_include_running_payload_digest(pack):
    empty, *valid, mismatched = read_archive_chunks(b"".join(map(pack, RECORDS)))
    assert (
        b"".join(chunk.data for chunk in valid) == PAYLOAD
        and valid[0].http_head == HTTP_HEAD
    )
    assert [c.running_sha1 for c in valid] == [
        sha1(PAYLOAD[: 100 * n]) for n in range(1, 12)
    ]
    assert [chunk.is_last for chunk in valid] == [False] * 10 + [True]
    assert (empty.digest_ok, valid[-1].digest_ok, mismatched.digest_ok) == (
        None,
        True,
        False,
    )


@pytest.mark.parametrize("data", CORRUPT_RECORDS, ids=len)
def test_read_rejects_corrupt_archive(data):
    with pytest.raises(WarcError):
        read_archive_chunks(data)


@pytest.mark.parametrize("missing", [0, 3, 10])
def test_write_rejects_record_with_missing_chunk(missing):
    chunks = [
        chunk
        for chunk in read_archive_chunks(RECORDS[1])
        if chunk.chunk_number != missing
    ]
    with pytest.raises(WarcError):
        write_record(io.BytesIO(), chunks, level=1)


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    chunk_bytes, n_chunks = 2**16, 1000
    chunks = (
        Chunk("<urn:huge>", n, chunk_bytes * n_chunks, [], b"", bytes(chunk_bytes))
        for n in range(n_chunks)
    )
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "w+b") as file:
        write_record(file, chunks, level=1)
        file.seek(0)
        bytes_read = sum(len(chunk.data) for chunk in read_archive(file, chunk_bytes))
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == chunk_bytes * n_chunks and peak_memory < bytes_read / 20


def test_external_archives_round_trip_after_shuffle(spark, tmp_path):
    (source_dir := tmp_path / "100% foreign" / "deep").mkdir(parents=True)
    (source_dir / "plain.warc").write_bytes(b"".join(RECORDS[:2]))
    (source_dir / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, RECORDS[1:]))
    )
    chunks_df = read_chunks(
        list_archives(spark, str(source_dir.parent)), chunk_bytes=64
    )
    archives_df = write_archives(
        chunks_df.orderBy(rand(1)), str(tmp_path / "a copy"), archive_bytes=1
    )
    assert collect_multiset(archives_df, "records") == {(1,): 3}
    summary_df = summarize_records(read_chunks(archives_df, chunk_bytes=300))
    assert collect_by_key(
        summary_df, "record_id", "n_chunks", "payload_sha1", "digest_ok"
    ) == {
        "<urn:empty>": (1, sha1(b""), None),
        "<urn:sound>": (4, sha1(PAYLOAD), True),
        "<urn:altered>": (1, sha1(b"x"), False),
    }


def test_deduplicates_large_pages_as_revisit_records(spark, tmp_path):
    large = "é" * 500
    small = "e" * 999
    url = "http://example.com/\r\nX: y"
    rows = [(-1, url, large), (7, None, large), (7, None, large), (None, "u", large)]
    rows += [(2, "u", small), (3, "u", small), (4, "u", None), (4, "u", "z" * 300_000)]
    pages_df = with_conflicting_columns(make_df(spark, PAGES.schema, rows))
    archives_df = write_archives(
        pages_to_chunks(pages_df, chunk_bytes=333), str(tmp_path), in_order=True
    )
    summary_df = summarize_archived_pages(read_chunks(archives_df))
    columns = "page_id", "payload_bytes", "payload_digest", "refers_to"
    assert collect_multiset(summary_df, *columns) == {
        (page_id, len(payload), sha1(payload), 7 if page_id in (-1, None) else None): 1
        for page_id, _, html in rows
        for payload in [(html or "").encode()]
    }
    raw_warc = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert (
        raw_warc.count(b"WARC-Type: revisit") == 2
        and b"example.com/%0D%0AX" in raw_warc
    )
    assert collect_multiset(summary_df, "record_type", "digest_ok") == {
        ("response", True): 5,
        ("revisit", None): 2,
    }


def test_ignores_files_from_failed_task_attempts(spark, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "left behind.warc.gz").write_bytes(b"cut off")
            raise OSError("task failure made up for the test")

    chunks_df = pages_to_chunks(
        make_df(spark, PAGES.schema, [(n, "u", f"page {n}") for n in range(50)])
    )
    flaky_df = chunks_df.mapInArrow(fail_at_end_of_first_attempt, chunks_df.schema)
    write_archives(flaky_df, str(tmp_path), in_order=True)
    summary_df = summarize_archived_pages(
        read_chunks(list_archives(spark, str(tmp_path)))
    )
    assert sorted(collect_tuples(summary_df, "page_id")) == [(n,) for n in range(50)]
