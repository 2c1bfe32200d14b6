"""A segment tree that maintains a text's token count across edits without re-encoding the whole text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

LEAF_CHARS = 128

# A pre-token always ends where whitespace follows non-whitespace, and the text on either side of
# such a boundary is tokenized independently. Leaves are split only at these boundaries.
_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")

TokenCounter = Callable[[str], int]


class Edit(NamedTuple):
    """A replacement of the code points in the half-open range [`start`, `end`)."""

    start: int
    end: int
    replacement: str


class TokenTree:
    """Segment tree of `chars` and `tokens` sums, where each leaf is a run of whole pre-tokens.

    Node 1 is the root, node `n` has children `2n` and `2n + 1`, and the second half of each array
    holds the leaves in order. Some leaves may be empty.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @staticmethod
    def of(text: str, count_tokens: TokenCounter) -> TokenTree:
        leaves = _split_into_leaves(text)
        return TokenTree(
            _build_sum_tree(map(len, leaves)),
            _build_sum_tree(map(count_tokens, leaves)),
        )

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def edit(
        self, text: str, edits: Iterable[Edit], count_tokens: TokenCounter
    ) -> tuple[str, int]:
        """Apply edits to the tree's text and return the new text and the number of re-encoded chars.

        Positions refer to the original text and are clamped to its bounds. Edits are applied in
        sorted order, and an edit that overlaps an earlier one starts at the end of that edit.
        """
        parts = []
        prefix_end = len(text)
        encoded_chars = 0
        # Process right to left so that the remaining leaf indices and text offsets stay valid.
        for first_leaf, last_leaf, start, end, region_edits in reversed(
            self._regions(_normalize_edits(edits, len(text)))
        ):
            region_text = _apply_edits_to_range(text, start, end, region_edits)
            self._replace_leaves(
                first_leaf, last_leaf, _split_into_leaves(region_text), count_tokens
            )
            parts += [text[end:prefix_end], region_text]
            prefix_end = start
            encoded_chars = encoded_chars + len(region_text)
        return text[:prefix_end] + "".join(reversed(parts)), encoded_chars

    def _regions(
        self, edits: Iterable[Edit]
    ) -> list[tuple[int, int, int, int, list[Edit]]]:
        """Group edits into disjoint leaf ranges, each with its text offsets and its edits.

        A range includes the character on either side of each edit, so it still starts and ends at
        a pre-token boundary after editing.
        """
        regions = []
        for edit in edits:
            first_leaf, start, _ = self._leaf_at(edit.start - 1)
            last_leaf, _, end = self._leaf_at(edit.end)
            region_edits = []
            if regions and first_leaf <= regions[-1][1]:
                first_leaf, _, start, _, region_edits = regions.pop()
            region_edits.append(edit)
            regions.append((first_leaf, last_leaf, start, end, region_edits))
        return regions

    def _leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing `position`, clamped to the text."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start, n_leaves = 1, 0, len(self.chars) // 2
        while node < n_leaves:
            node *= 2
            if position >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node - n_leaves, start, start + self.chars[node]

    def _replace_leaves(
        self,
        first_leaf: int,
        last_leaf: int,
        new_leaves: Sequence[str],
        count_tokens: TokenCounter,
    ) -> None:
        """Distribute new leaves over the existing slots, or rebuild the tree if there are too many."""
        n_leaves = len(self.chars) // 2
        n_slots = last_leaf - first_leaf + 1
        if len(new_leaves) > 2 * n_slots:
            for sums, size_fn in ((self.chars, len), (self.tokens, count_tokens)):
                before = sums[n_leaves : n_leaves + first_leaf]
                after = sums[n_leaves + last_leaf + 1 :]
                sums[:] = _build_sum_tree(
                    [*before, *map(size_fn, new_leaves), *filter(None, after)]
                )
            return
        slot_ranges = pairwise(
            len(new_leaves) * slot // n_slots for slot in range(n_slots + 1)
        )
        for node, (start, end) in enumerate(slot_ranges, n_leaves + first_leaf):
            leaf = "".join(new_leaves[start:end])
            char_delta = len(leaf) - self.chars[node]
            token_delta = count_tokens(leaf) - self.tokens[node]
            while node:
                self.chars[node] += char_delta
                self.tokens[node] += token_delta
                node //= 2


def _split_into_leaves(text: str) -> list[str]:
    leaves, start = [], 0
    while boundary := _BOUNDARY.search(text, start + LEAF_CHARS):
        leaves.append(text[start : boundary.start()])
        start = boundary.start()
    return [*leaves, text[start:]]


def _build_sum_tree(leaf_values: Iterable[int]) -> list[int]:
    level = list(leaf_values)
    level += [0] * ((1 << (len(level) - 1).bit_length()) - len(level))
    nodes = level
    while len(level) > 1:
        level = [left + right for left, right in zip(level[0::2], level[1::2])]
        nodes = level + nodes
    return [0, *nodes]


def _normalize_edits(edits: Iterable[Edit], text_length: int) -> Iterable[Edit]:
    last_end = 0
    for start, end, replacement in sorted(edits):
        start = min(max(start, last_end), text_length)
        last_end = min(max(end, start), text_length)
        yield Edit(start, last_end, replacement)


def _apply_edits_to_range(
    text: str, start: int, end: int, edits: Iterable[Edit]
) -> str:
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join([*parts, text[start:end]])
