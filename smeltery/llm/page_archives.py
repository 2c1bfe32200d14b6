"""Convert web pages to WARC records with deduplicated payloads, and map records to page ids."""

from datetime import UTC, datetime
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    floor,
    format_string,
    greatest,
    least,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from smeltery.llm.warc import CHUNK_BYTES, get_header, summarize_records
from smeltery.storage.scratch import materialize_lookup

MIN_REVISIT_BYTES = 1000

# The WARC 1.1 profile for a revisit record with an identical payload digest.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "\r\n".join(
    [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: %d",
        "",
        "",
    ]
)
# The base-32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_NUMBER_DIGITS = digits + ascii_uppercase[:22]
_RFC_DIGITS = ascii_uppercase + "234567"


def pages_to_chunks(
    pages: DataFrame,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each row of `page_id`, `url` and `html` to a WARC record, as ordered chunk rows.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id becomes a response record and
    the others become revisit records, which refer to it and store no payload. A null URL becomes
    `about:blank`, and line breaks in URLs are percent-encoded. Record ids are derived from the row
    contents, so duplicate rows produce duplicate records. Records are dated `captured_at`, which
    defaults to the current time.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    url = coalesce("url", lit("about:blank"))
    for character in "\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    record_id = format_string("<urn:page:%d:%x>", "page_id", xxhash64("url", "html"))
    size = length("payload").cast("long")
    records = pages.select(
        struct("page_id", record_id.alias("id"), url.alias("url")).alias("record"),
        payload.alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))

    large_records = records.filter(size >= min_revisit_bytes)
    payload_groups = large_records.groupBy("content").agg(
        F.max("record").alias("original"), count("*").alias("copies")
    )
    originals = materialize_lookup(payload_groups.filter("copies > 1").drop("copies"))
    refers_to = when(col("original") != col("record"), col("original"))
    with_originals = records.join(originals, "content", "left").withColumn(
        "original", refers_to
    )

    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    stored_bytes = when(col("original").isNull(), size).otherwise(0)
    chunk_numbers = sequence(
        lit(0), floor(greatest(stored_bytes - 1, lit(0)) / chunk_bytes)
    )
    chunk_number = col("number").cast("int")
    return with_originals.withColumn("number", explode(chunk_numbers)).select(
        col("record.id").alias("record_id"),
        chunk_number.alias("chunk_number"),
        stored_bytes.alias("payload_bytes"),
        when(chunk_number == 0, _build_warc_headers(date)).alias("headers"),
        when(
            chunk_number == 0, format_string(_HTTP_HEADER_TEMPLATE, size).cast("binary")
        ).alias("http_head"),
        substring(
            "payload",
            chunk_number * chunk_bytes + 1,
            least(stored_bytes, lit(chunk_bytes)).cast("int"),
        ).alias("data"),
    )


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Summarize the chunks read from a page archive into one row per record.

    The columns are `page_id`, `payload_bytes`, `payload_digest` (SHA-1), `record_type`, `refers_to`
    (a revisit's original page), `url`, `n_chunks` and `digest_ok`. For a response, the size and
    digest come from the bytes read; for a revisit, they are the values declared in its headers for
    the original payload.
    """
    is_revisit = get_header("WARC-Type") == "revisit"
    declared_size = regexp_extract(
        col("http_head").cast("string"), r"Content-Length: (\d+)", 1
    )
    declared_digest = _base32_to_hex(
        substring_index(get_header("WARC-Payload-Digest"), ":", -1)
    )
    size = when(is_revisit, declared_size.try_cast("long")).otherwise(
        col("payload_bytes")
    )
    digest = when(is_revisit, declared_digest).otherwise(col("payload_sha1"))
    return summarize_records(chunks).select(
        _extract_page_id(col("record_id")).alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        get_header("WARC-Type").alias("record_type"),
        _extract_page_id(get_header("WARC-Refers-To")).alias("refers_to"),
        get_header("WARC-Target-URI").alias("url"),
        "n_chunks",
        "digest_ok",
    )


def _build_warc_headers(date: str) -> Column:
    is_revisit = col("original").isNotNull()
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("record.url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(F.sha1("payload"))),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": col("original.id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    pairs = [
        (lit(name).alias("name"), value.alias("value"))
        for name, value in fields.items()
    ]
    return array(*(struct(*pair) for pair in pairs))


def _extract_page_id(record_id: Column) -> Column:
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex digest to base 32 in 40-bit groups (10 hex digits to 8 base-32 digits)."""
    groups = regexp_extract_all(sha1, lit(".{10}"), 0)
    converted = transform(groups, lambda group: lpad(conv(group, 16, 32), 8, "0"))
    return translate(array_join(converted, ""), _NUMBER_DIGITS, _RFC_DIGITS)


def _base32_to_hex(sha1: Column) -> Column:
    groups = regexp_extract_all(
        translate(sha1, _RFC_DIGITS, _NUMBER_DIGITS), lit(".{8}"), 0
    )
    converted = transform(groups, lambda group: lpad(conv(group, 32, 16), 10, "0"))
    return lower(array_join(converted, ""))
