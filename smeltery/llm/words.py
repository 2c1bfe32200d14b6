"""Vectorized word tokenization into flat NumPy arrays, and 64-bit hashing of word spans.

Words are delimited by ASCII whitespace.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_GOLDEN_INVERSE = pow(_GOLDEN, -1, 2**64)


def mix_hash(values: np.ndarray, salt: np.ndarray | int = 1) -> np.ndarray:
    """Hash 64-bit integers with a salted SplitMix64 mixing function."""
    salts = np.atleast_1d(salt).astype(np.uint64)
    mixed = values.astype(np.uint64, copy=False) + salts * np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


class Groups:
    """Offsets that split a flat array into contiguous groups of the given sizes."""

    def __init__(self, sizes: np.ndarray):
        self.sizes = np.asarray(sizes, np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        self.starts, self.ends = self.offsets[:-1], self.offsets[1:]
        self.total = int(self.offsets[-1])

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Repeat each group's value once per element in the group."""
        return np.repeat(group_values, self.sizes)

    def owners(self) -> np.ndarray:
        """Return the group index of each element."""
        return self.spread(np.arange(len(self.sizes)))

    def count_from(self, start_values: np.ndarray | int = 0) -> np.ndarray:
        """Number each group's elements consecutively, starting from its entry in `start_values`."""
        return np.arange(self.total) + self.spread(start_values - self.starts)

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum integers or booleans per group. Unsigned sums wrap around on overflow."""
        prefix_sums = np.cumulative_sum(values, include_initial=True)
        return prefix_sums[self.ends] - prefix_sums[self.starts]

    def split(self, values: np.ndarray) -> list[np.ndarray]:
        """Split `values` into one view per group."""
        return [values[start:end] for start, end in pairwise(self.offsets.tolist())]

    def lists(self, values: np.ndarray | pa.Array) -> pa.ListArray:
        """Build an Arrow array with one list per group."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), _to_signed(values)
        )

    def records(self, **fields: np.ndarray | pa.Array) -> pa.ListArray:
        """Build an Arrow array with one list of structs per group."""
        columns = [_to_signed(values) for values in fields.values()]
        return self.lists(pa.StructArray.from_arrays(columns, names=list(fields)))


class TokenizedTexts:
    """A text column tokenized into words, which are indexed consecutively across all texts.

    `data` holds the concatenated bytes, with a newline after each text, and `text_bytes` groups them
    by text. Word `i` is `data[starts[i]:ends[i]]`, and `per_text` groups the words by text.
    """

    def __init__(self, texts: pa.Array, *, fold_case: bool = True):
        texts = texts.cast(pa.string()).fill_null("")
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if fold_case else texts, "", "\n"
        )
        self.text_bytes = Groups(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(
            terminated.buffers()[2], np.uint8, self.text_bytes.total
        )
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.per_text = Groups(
            np.diff(np.searchsorted(self.starts, self.text_bytes.offsets))
        )

    def per_line(self) -> Groups:
        """Group the words by line."""
        line_ends = np.searchsorted(self.starts, np.flatnonzero(self.data == 0x0A))
        return Groups(np.diff(line_ends, prepend=0))

    def spellings(self) -> pa.BinaryArray:
        """Return the bytes of each word."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the words in each half-open span, in constant time per span."""
        prefix_sums, inverse_powers = self._polynomial
        return mix_hash(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def windows(self, length: int) -> tuple[np.ndarray, Groups]:
        """Return the start index of every `length`-word sliding window within a text, grouped by text."""
        per_text = Groups(np.maximum(self.per_text.sizes - length + 1, 0))
        return per_text.count_from(self.per_text.starts), per_text

    def shingle_sets(
        self, length: int, spans: tuple[np.ndarray, np.ndarray] | None = None
    ) -> tuple[np.ndarray, Groups]:
        """Return the sorted, distinct hashes of the `length`-word shingles in each text or span.

        A text or span with fewer than `length` words yields one shingle, or none if it has no words.
        """
        starts, ends = spans or (self.per_text.starts, self.per_text.ends)
        set_groups = Groups(np.maximum(ends - starts - length + 1, ends > starts))
        shingle_starts = set_groups.count_from(starts)
        hashes = self.span_hashes(
            shingle_starts, np.minimum(shingle_starts + length, set_groups.spread(ends))
        )
        for group_hashes in set_groups.split(hashes):
            group_hashes.sort()
        is_first_occurrence = run_start_mask(hashes, set_groups)
        return hashes[is_first_occurrence], Groups(set_groups.sum(is_first_occurrence))

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Rolling hash tables: prefix sums of word hashes times powers of an odd base, and inverse powers."""
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.starts), base, np.uint64))
            for base in (_GOLDEN, _GOLDEN_INVERSE)
        )
        return (
            np.cumulative_sum(self._word_hashes() * powers, include_initial=True),
            inverse_powers,
        )

    def _word_hashes(self) -> np.ndarray:
        """Hash each word in 8-byte blocks, salting each block with its distance from the word's end."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        blocks = Groups((self.ends - self.starts + 7) >> 3)
        word_indices = blocks.owners()
        byte_offsets = (
            8 * np.arange(blocks.total)
            + (self.starts - 8 * blocks.starts)[word_indices]
        )
        remaining_bytes = self.ends[word_indices] - byte_offsets
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        return mix_hash(
            blocks.sum(
                mix_hash(uint64_view[byte_offsets] << excess_bits, remaining_bytes)
            )
        )


def run_start_mask(values: np.ndarray, groups: Groups) -> np.ndarray:
    """Return a mask of the elements that start a group or differ from the previous element."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    is_run_start[groups.starts[groups.sizes > 0]] = True
    return is_run_start


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size `length` marking the positions covered by any of the half-open spans."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def _to_signed(values: np.ndarray | pa.Array) -> np.ndarray | pa.Array:
    """Reinterpret uint64 hashes as int64, since Spark has no unsigned integer types."""
    is_hash = isinstance(values, np.ndarray) and values.dtype == np.uint64
    return values.view(np.int64) if is_hash else values
