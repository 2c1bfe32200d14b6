"""Word probabilities under a unigram subword model, marginalized over all segmentations.

A word's lattice has a node at each byte boundary and an edge for each piece the word contains. The
forward algorithm sums over all paths through the lattice in log space (Kudo, 2018).
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from smeltery.llm.batches import as_bytes
from smeltery.llm.words import Groups

# Prepended to every word so that pieces can encode the start of a word.
WORD_START = b" "


class PieceVocabulary:
    """A fixed vocabulary of byte strings stored as a trie, with a `prior` probability for each.

    Missing single bytes are added with the minimum weight (byte fallback), so that any word can be
    segmented.
    """

    def __init__(self, weights: Mapping[bytes, float]):
        fallback = {bytes([byte]): min(weights.values()) for byte in range(256)}
        weights = {**fallback, **weights}
        self.spellings = list(weights)
        self.prior = np.array(list(weights.values())) / sum(weights.values())

        prefixes = sorted(
            {piece[: end + 1] for piece in weights for end in range(len(piece))}
        )
        state_by_prefix = {b"": -1} | {
            prefix: state for state, prefix in enumerate(prefixes)
        }
        self._moves = pd.Index(
            [state_by_prefix[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[state_by_prefix[piece] for piece in weights]] = np.arange(
            len(weights)
        )

    def occurrences(self, data: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        """Return three rows (starts, ends and piece IDs) describing all piece matches in `data`.

        `remaining_bytes` gives the maximum match length at each position.
        """
        starts = np.flatnonzero(remaining_bytes)
        states = np.full(len(starts), -1)
        length = 0
        matches = []
        while len(starts):
            states = self._moves.get_indexer(states * 256 + data[starts + length])
            starts = starts[states >= 0]
            states = states[states >= 0]
            length = length + 1
            piece_ids = self._piece_at[states]
            match_starts = starts[piece_ids >= 0]
            matches.append(
                np.stack(
                    [match_starts, match_starts + length, piece_ids[piece_ids >= 0]]
                )
            )
            can_extend = remaining_bytes[starts] > length
            starts = starts[can_extend]
            states = states[can_extend]
        return np.hstack(matches)


class Lattice:
    """A batch of word lattices, vectorized across words and processed one byte position at a time."""

    def __init__(
        self,
        words: pa.Array,
        vocabulary: PieceVocabulary,
        log_probabilities: np.ndarray,
    ):
        # The trailing byte is padding that gives each word's final node an index.
        padded_words = [WORD_START + word + b"\0" for word in as_bytes(words)]
        self._nodes = Groups([len(word) for word in padded_words])
        position = self._nodes.count_from()
        remaining_bytes = self._nodes.spread(self._nodes.sizes - 1) - position
        edges = vocabulary.occurrences(
            np.frombuffer(b"".join(padded_words), np.uint8), remaining_bytes
        )
        self._start, self._end, self._piece = edges.take(
            np.argsort(position[edges[0]], kind="stable"), axis=1
        )
        self._weight = log_probabilities[self._piece]
        self._n_pieces = len(log_probabilities)
        edges_by_position = Groups(np.bincount(position[self._start]))
        self._steps = [
            slice(*bounds) for bounds in pairwise(edges_by_position.offsets.tolist())
        ]

    def log_probabilities(self) -> np.ndarray:
        """Return the natural logarithm of each word's probability."""
        return self._forward()[self._nodes.ends - 1]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count given `word_counts`.

        Uses the forward-backward algorithm to weight each segmentation by its posterior probability.
        """
        final_nodes = self._nodes.ends - 1
        forward = self._forward()
        backward = self._sweep(final_nodes, self._end, self._start, self._steps[::-1])
        word_ids = self._nodes.owners()[self._start]
        log_posterior = (
            forward[self._start]
            + self._weight
            + backward[self._end]
            - forward[final_nodes][word_ids]
        )
        return np.bincount(
            self._piece, np.exp(log_posterior) * word_counts[word_ids], self._n_pieces
        )

    def _forward(self) -> np.ndarray:
        return self._sweep(self._nodes.starts, self._start, self._end, self._steps)

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: list[slice],
    ) -> np.ndarray:
        """Return, for each node, the log of the total weight of all paths from its word's origin."""
        log_totals = np.full(self._nodes.total, -np.inf)
        log_totals[origins] = 0
        for step in steps:
            np.logaddexp.at(
                log_totals,
                targets[step],
                log_totals[sources[step]] + self._weight[step],
            )
        return log_totals
