"""Streaming WARC 1.1 (ISO 28500) reader and writer that process records in chunks to bound memory use."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO, NamedTuple

# Maximum number of bytes read for a WARC or HTTP header block.
MAX_HEAD_BYTES = 2**20

_GZIP_MAGIC, _GZIP_WINDOW_BITS = b"\x1f\x8b", 31
_RECORD_END = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised for a malformed or truncated archive, or for chunks that don't form a complete record."""


class Chunk(NamedTuple):
    """A slice of a record's payload. Chunk 0 also carries the WARC `headers` and the `http_head`.

    `running_sha1` is the digest of the payload up to the end of this chunk, so on the last chunk it
    covers the full payload. The last chunk's `digest_ok` indicates whether it matches the SHA-1
    declared in the header, and is None if the header has no SHA-1 for this payload.
    """

    record_id: str
    chunk_number: int
    payload_bytes: int
    headers: list[tuple[str, str]] | None
    http_head: bytes | None
    data: bytes
    is_last: bool | None = None
    running_sha1: str | None = None
    digest_ok: bool | None = None


def read_archive(file: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield one or more chunks for every record in a buffered file, either plain or gzipped."""
    stream = (
        gzip.GzipFile(fileobj=file) if file.peek(2).startswith(_GZIP_MAGIC) else file
    )
    try:
        while version_line := stream.readline(MAX_HEAD_BYTES):
            if version_line.startswith(b"WARC/"):
                yield from _read_record(stream, chunk_bytes)
            elif version_line.strip():
                raise WarcError(f"expected a record but found {version_line[:40]!r}")
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise WarcError(f"damaged gzip data: {error}") from error


def write_record(file: BinaryIO, chunks: Iterable[Chunk], level: int) -> None:
    """Write one record as a gzip member. Chunks must be in order; duplicates are skipped."""
    first_chunk = next(chunks := iter(chunks))
    if first_chunk.chunk_number != 0:
        raise WarcError(
            f"record {first_chunk.record_id} starts at chunk {first_chunk.chunk_number}"
        )
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW_BITS)
    http_head = first_chunk.http_head or b""
    file.write(
        compressor.compress(
            _serialize_header(first_chunk, len(http_head) + first_chunk.payload_bytes)
            + http_head
        )
    )
    expected_number, bytes_written = 0, 0
    for chunk in chain([first_chunk], chunks):
        if chunk.chunk_number == expected_number:
            file.write(compressor.compress(chunk.data or b""))
            expected_number = expected_number + 1
            bytes_written = bytes_written + len(chunk.data or b"")
    if bytes_written != first_chunk.payload_bytes:
        raise WarcError(
            f"record {first_chunk.record_id} has {bytes_written} of {first_chunk.payload_bytes} bytes"
        )
    file.write(compressor.compress(_RECORD_END) + compressor.flush())


def _serialize_header(first_chunk: Chunk, content_length: int) -> bytes:
    overrides = {
        "WARC-Record-ID": first_chunk.record_id,
        "Content-Length": str(content_length),
    }
    reserved_names = {name.lower() for name in overrides}
    other_headers = [
        field
        for field in first_chunk.headers or ()
        if field[0].lower() not in reserved_names
    ]
    lines = [
        f"{name}: {value}"
        for name, value in [*other_headers, *overrides.items()]
        if value is not None
    ]
    if any("\n" in line or "\r" in line for line in lines):
        raise WarcError(
            f"record {first_chunk.record_id!r} has a line break in a header"
        )
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    headers = _fields(_read_head(stream, MAX_HEAD_BYTES))
    header_map = {name.lower(): value for name, value in headers}
    record_id = header_map.get("warc-record-id")
    content_length = header_map.get("content-length", "")
    if not record_id or not content_length.isdecimal():
        raise WarcError(f"record {record_id} lacks its id or its length")
    is_http = header_map.get("content-type", "").lower().startswith("application/http")
    http_head = (
        _read_head(stream, min(int(content_length), MAX_HEAD_BYTES)) if is_http else b""
    )
    # Revisit and segmented records declare the digest of a payload stored wholly or partly elsewhere.
    is_partial = (
        header_map.get("warc-type") == "revisit" or "warc-segment-number" in header_map
    )
    declared_digest = "" if is_partial else header_map.get("warc-payload-digest", "")

    payload_bytes = remaining = int(content_length) - len(http_head)
    digest = hashlib.sha1()
    for chunk_number in count():
        data = stream.read(read_size := min(remaining, chunk_bytes))
        if len(data) < read_size:
            raise WarcError(f"record {record_id} is cut short")
        digest.update(data)
        remaining -= read_size
        header_values = (None, None) if chunk_number else (headers, http_head)
        digest_ok = (
            None if remaining else _digest_matches(declared_digest, digest.digest())
        )
        yield Chunk(
            record_id,
            chunk_number,
            payload_bytes,
            *header_values,
            data,
            not remaining,
            digest.hexdigest(),
            digest_ok,
        )
        if not remaining:
            return


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read lines up to and including the first empty line, stopping at `max_bytes`."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _fields(head: bytes) -> list[tuple[str, str]]:
    fields = []
    for line in head.decode(errors="replace").split("\n"):
        if fields and line.startswith((" ", "\t")):
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip(" \t\r")))
    return fields


def _digest_matches(declared_digest: str, sha1: bytes) -> bool | None:
    algorithm, _, value = declared_digest.upper().partition(":")
    encoded_digests = base64.b32encode(sha1).decode(), sha1.hex().upper()
    return value in encoded_digests if algorithm == "SHA1" else None
