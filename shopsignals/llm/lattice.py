"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from shopsignals.llm.words import buffers, positions_within_groups, mark_run_starts


class PieceTrie:
    """A byte-level vocabulary trie. It includes every single byte, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = list(
            dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
        )
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._moves = pd.Index(np.fromiter(transitions, np.int64))
        self.piece_at = np.full(len(transitions) + 1, -1)
        self.piece_at[terminal_nodes] = np.arange(len(self.pieces))

    @classmethod
    def from_rank_file(cls, path: str) -> PieceTrie:
        """Load the vocabulary from a file with one base64-encoded piece and its rank per line."""
        return cls(
            [base64.b64decode(piece) for piece in Path(path).read_bytes().split()[0::2]]
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child node for each (node, byte) pair, or 0 if there is no such transition."""
        return self._moves.get_indexer(nodes << 8 | next_bytes) + 1


class Lattice:
    """A DAG with a node at each byte boundary of each word and an edge for each matching piece."""

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        data, offsets = buffers(words)
        lengths = np.diff(offsets)
        byte_to_word = np.repeat(np.arange(len(lengths)), lengths)

        edges = []
        starts = np.arange(len(data))
        word_ends = offsets[byte_to_word + 1]
        nodes = 0
        while len(starts):
            ends = starts + len(edges) + 1
            nodes = trie.step(np.int64(nodes), data[ends - 1])
            is_match = (nodes > 0) & (trie.piece_at[nodes] >= 0)
            edges.append(
                (starts[is_match], ends[is_match], trie.piece_at[nodes[is_match]])
            )
            can_extend = (nodes > 0) & (ends < word_ends)
            starts = starts[can_extend]
            word_ends = word_ends[can_extend]
            nodes = nodes[can_extend]

        starts, ends, self.pieces = map(np.concatenate, zip(*edges))
        self.words = byte_to_word[starts]
        self._sources, self._targets = starts + self.words, ends + self.words
        self._gaps = positions_within_groups(lengths + 1)
        self._last_nodes = offsets[1:] + np.arange(len(lengths))

    def log_likelihoods(self, edge_log_p: np.ndarray) -> np.ndarray:
        """Return each word's log-probability per column, marginalised over its segmentations."""
        return self._sweep(self._sources, self._targets, self._gaps, edge_log_p)[
            self._last_nodes
        ]

    def edge_posteriors(self, edge_log_p: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is part of its word's segmentation."""
        forward = self._sweep(self._sources, self._targets, self._gaps, edge_log_p)
        backward = self._sweep(self._targets, self._sources, -self._gaps, edge_log_p)
        log_joint = forward[self._sources] + edge_log_p + backward[self._targets]
        return np.exp(log_joint - forward[self._last_nodes[self.words]])

    @staticmethod
    def _sweep(
        sources: np.ndarray,
        targets: np.ndarray,
        levels: np.ndarray,
        edge_log_p: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths into each node, level by level for all words."""
        order = np.argsort(levels[targets] * len(levels) + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        edge_log_p = edge_log_p[order]
        is_first_edge = mark_run_starts(targets)
        level_offsets = [
            *np.flatnonzero(mark_run_starts(levels[targets])).tolist(),
            len(targets),
        ]
        log_sums = np.zeros((len(levels), *edge_log_p.shape[1:]))
        for level in map(slice, level_offsets, level_offsets[1:]):
            path_log_p = log_sums[sources[level]] + edge_log_p[level]
            group_starts = np.flatnonzero(is_first_edge[level])
            log_sums[targets[level][group_starts]] = np.logaddexp.reduceat(
                path_log_p, group_starts
            )
        return log_sums
