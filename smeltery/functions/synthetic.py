"""Column expressions that generate synthetic event fields from the event id."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    get,
    lit,
    pmod,
    rand,
    rint,
    timestamp_micros,
    unix_micros,
)

from smeltery.functions import utc

# Sales funnel steps, in the order they are assigned to synthetic events.
FUNNEL_LABELS = ("view", "click", "purchase")

# Primes for the quadratic hash used by deterministic amounts; small enough to avoid 64-bit overflow.
_MIX_MODULUS = 1_000_003
_MIX_SQUARE = 7_919
_MIX_LINEAR = 104_729


def round_robin_label(key: Column, labels: Sequence[str] = FUNNEL_LABELS) -> Column:
    """Assign labels round-robin, starting with the first at key 0. Negative keys wrap around."""
    if not labels:
        raise ValueError("at least one label is needed")
    return get(lit(list(labels)), pmod(key, len(labels)).cast("int"))


def random_amount(key: Column, high: int = 100, deterministic: bool = False) -> Column:
    """Generate an amount with two decimal places, uniform from 0 to `high` inclusive.

    By default, each call draws new random values. With `deterministic`, amounts are an integer hash
    of the key instead, so they are reproducible across runs and independent of partitioning.
    """
    if not deterministic:
        return rint(rand() * (high * 100)) / 100
    residue = pmod(key.cast("long"), _MIX_MODULUS)
    hashed = residue * (residue * _MIX_SQUARE + _MIX_LINEAR) % _MIX_MODULUS
    return hashed % (high * 100 + 1) / 100


def backdated_timestamp(seconds: Column, anchor: datetime | None = None) -> Column:
    """Return the timestamp `seconds` before `anchor`, which defaults to the query start time."""
    anchor_ts = current_timestamp() if anchor is None else lit(anchor)
    return timestamp_micros(
        unix_micros(anchor_ts) - seconds.cast("long") * utc.duration_micros(utc.SECOND)
    )
