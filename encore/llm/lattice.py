"""Subword segmentation lattices and the forward-backward algorithm over them."""

from itertools import pairwise

import numpy as np
import pandas as pd

from encore.llm.parcels import stable_argsort
from encore.llm.texts import Texts, group_indices


class PieceTrie:
    """A byte-level trie of vocabulary pieces. Node 0 is the root, and transition ``steps[n]`` leads to node n + 1."""

    def __init__(self, pieces: list[bytes]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        self.size = len(pieces)
        self.steps = pd.Index(
            [prefix_to_node[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self.piece_at = np.full(len(prefixes), -1, np.int32)
        self.piece_at[[prefix_to_node[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )


class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an edge per piece match."""

    def __init__(self, trie: PieceTrie, words: Texts):
        self._word, self._depth = group_indices(words.sizes + 1)
        self._height = words.sizes[self._word] - self._depth
        self._last = np.flatnonzero(self._height == 0)
        next_byte = np.insert(words.data, words.bounds[1:], 0)

        edges, length = [np.empty((3, 0), np.int32)], 0
        start = np.flatnonzero(self._height)
        node = np.zeros_like(start)
        while len(start):
            node = trie.steps.get_indexer(node << 8 | next_byte[start + length]) + 1
            length += 1
            piece = trie.piece_at[node]
            match_starts = start[piece >= 0]
            edges.append(
                np.stack(
                    [match_starts, match_starts + length, piece[piece >= 0]],
                    dtype=np.int32,
                )
            )
            can_extend = (node > 0) & (self._height[start] > length)
            start, node = start[can_extend], node[can_extend]
        self._start, self._end, self._piece = np.hstack(edges)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over segmentations, per column of ``log_probabilities``."""
        return self._sweep(self._start, self._end, self._depth, log_probabilities)[
            self._last
        ]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model, given word frequencies in ``weights``."""
        forward = self._sweep(self._start, self._end, self._depth, log_probabilities)
        backward = self._sweep(self._end, self._start, self._height, log_probabilities)
        word_idx = self._word[self._start]
        edge_log_probs = (
            forward[self._start] + log_probabilities[self._piece] + backward[self._end]
        )
        edge_counts = (
            np.exp(edge_log_probs - forward[self._last][word_idx]) * weights[word_idx]
        )
        return np.bincount(self._piece, edge_counts, len(log_probabilities))

    def _sweep(
        self,
        source: np.ndarray,
        target: np.ndarray,
        depth: np.ndarray,
        scores: np.ndarray,
    ) -> np.ndarray:
        """Run the forward algorithm on all words at once, batching edges by length and depth."""
        log_sums = np.zeros((len(depth), *scores.shape[1:]))
        order = stable_argsort(depth[target])
        source = source[order]
        target = target[order]
        piece = self._piece[order]
        batch_starts = np.flatnonzero(
            np.diff(depth[target], prepend=0) | np.diff(target - source, prepend=0)
        )
        for start, end in pairwise([*batch_starts.tolist(), len(order)]):
            incoming = log_sums.take(source[start:end], axis=0) + scores.take(
                piece[start:end], axis=0
            )
            # Every single byte is a piece, so a node's first incoming edge always has length 1.
            is_first_edge = abs(target[start] - source[start]) == 1
            log_sums[target[start:end]] = (
                incoming
                if is_first_edge
                else _log_add_exp(log_sums.take(target[start:end], axis=0), incoming)
            )
        return log_sums


def _log_add_exp(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute log(exp(a) + exp(b)). The correction term uses float32, which NumPy vectorises."""
    return np.maximum(a, b) + np.log(
        1 + np.exp(-np.abs(a - b).clip(max=30).astype(np.float32))
    )
