"""Match a corpus's word n-grams against an n-gram table using built-in Spark functions."""

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    translate,
    when,
    xxhash64,
)

from smeltery.llm.corpus import DOC_KEY_COLUMNS, select_keyed_texts
from smeltery.storage.scratch import materialize_lookup, materialize

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# The Bloom filter has at most 2**22 rows of 64 bits, which is ample for about ten million n-grams.
_SLOT_BITS, _BITS_PER_GRAM = 22, 3


def tokenize_normalized(text: Column | str) -> Column:
    """Lowercase A-Z and split into words on ASCII punctuation, whitespace and control characters."""
    normalized = translate(
        coalesce(text, lit("")),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def explode_ngrams(df: DataFrame, length: int) -> DataFrame:
    """Explode the non-empty `words` array into one row per n-gram, with its `gram` and `offset`.

    An array with fewer than `length` words yields a single n-gram.
    """
    offsets = sequence(lit(0), greatest(size("words") - length, lit(0)))
    exploded = df.withColumn("offset", explode(offsets))
    return exploded.withColumn(
        "gram", F.slice("words", col("offset") + 1, length)
    ).drop("words")


def find_ngram_matches(
    docs: DataFrame, ngrams: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Find every occurrence of a `gram` array from `ngrams` in each document's normalized words.

    Each match has the document key, `n_words`, the span [`start`, `end`) and the other columns of
    the matching `ngrams` row. Every document appears at least once, with null match columns if
    necessary.

    Sliding windows of the given `lengths` are checked against a broadcast Bloom filter during the
    scan, and only those that pass are joined to `ngrams` on their words. The filter's size is
    bounded, so more n-grams mean more false positives to verify but never a larger broadcast.
    """
    ngrams = materialize(ngrams)
    hashes = ngrams.select(xxhash64("gram").alias("hash"))
    bloom_filter = hashes.groupBy(_bloom_slot().alias("slot")).agg(
        bit_or(_bloom_mask()).alias("bits")
    )

    tokenized = select_keyed_texts(docs).select(
        *DOC_KEY_COLUMNS, tokenize_normalized("text").alias("words")
    )
    positions = sequence(lit(0), greatest(size("words") - col("width"), lit(0)))
    is_first_window = col("place") == 0
    candidates = (
        tokenized.withColumn("width", explode(lit(list(lengths) or [1])))
        .withColumn("place", explode(positions))
        .withColumn("window", F.slice("words", col("place") + 1, col("width")))
        .select(
            *DOC_KEY_COLUMNS,
            size("words").cast("long").alias("n_words"),
            "place",
            "window",
        )
        .withColumn("hash", xxhash64("window"))
        .join(broadcast(bloom_filter), _bloom_slot() == col("slot"), "left")
        .filter(
            (col("bits").bitwiseAND(_bloom_mask()) == _bloom_mask()) | is_first_window
        )
    )
    verified = candidates.join(
        materialize_lookup(ngrams), col("window") == col("gram"), "left"
    )
    start = when(col("gram").isNotNull(), col("place"))
    return verified.filter(start.isNotNull() | is_first_window).select(
        *DOC_KEY_COLUMNS,
        "n_words",
        start.alias("start"),
        (start + size("gram")).alias("end"),
        *(name for name in ngrams.columns if name != "gram"),
    )


def _bloom_slot() -> Column:
    """Return the Bloom filter row selected by the high bits of `hash`."""
    return shiftrightunsigned("hash", 64 - _SLOT_BITS)


def _bloom_mask() -> Column:
    """Return the bitmask that `hash` sets in its row, using six low bits per bit position."""
    positions = (
        shiftright("hash", 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_GRAM)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
