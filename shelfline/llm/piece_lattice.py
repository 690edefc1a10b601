"""Subword segmentation lattices with Viterbi and N-best decoding.

A lattice has a node at each character boundary and an edge for each piece that matches the text between two nodes.
The Viterbi pass computes the best score from a word's start to every node, vectorized over a batch of words. Those
scores are an exact heuristic for a backward search from the word's end, so A* yields complete paths in score order
without exploring dead ends (Nagata, "A Stochastic Japanese Morphological Analyzer Using a Forward-DP
Backward-A* N-Best Search Algorithm", 1994).
"""

import heapq
from collections.abc import Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.batches import sizes_to_offsets

# A symbol is a code point, or a value just above the Unicode range used as byte fallback for unknown characters.
FIRST_BYTE_SYMBOL = 0x110000
_SYMBOL_BITS = 21
_WORD_END = 2**_SYMBOL_BITS - 1
_NO_PIECE = -1


class PieceTrie:
    """A trie that maps symbol tuples to piece ids, laid out for vectorized matching at every position."""

    def __init__(self, pieces: Mapping[tuple[int, ...], int], scores: np.ndarray):
        # Quantize scores so that sums and tie comparisons are exact. The appended score represents a missing edge.
        self.scores = np.append(np.round(scores * 2**20) / 2**20, -np.inf)
        self._levels = []
        parent_states = {(): 0}
        for length in range(1, max(map(len, pieces)) + 1):
            prefixes = list(
                dict.fromkeys(
                    piece[:length] for piece in pieces if len(piece) >= length
                )
            )
            transitions = np.array(
                [
                    parent_states[prefix[:-1]] << _SYMBOL_BITS | prefix[-1]
                    for prefix in prefixes
                ]
            )
            self._levels.append(
                (
                    transitions,
                    np.array(
                        [pieces.get(prefix, _NO_PIECE) for prefix in prefixes], np.int32
                    ),
                )
            )
            parent_states = {prefix: state for state, prefix in enumerate(prefixes)}

    def edges(self, symbols: np.ndarray) -> np.ndarray:
        """Return the ids of matching pieces by length and end node, indexed as ``edges[length - 1, node]``."""
        edges = np.empty((len(self._levels), len(symbols)), np.int32)
        nodes = np.arange(len(symbols))
        states = np.zeros(len(symbols), np.int64)
        for level, (transitions, ids) in enumerate(self._levels):
            matches = pc.index_in(
                states << _SYMBOL_BITS | symbols[nodes], pa.array(transitions)
            )
            nodes = nodes[matches.is_valid().to_numpy(zero_copy_only=False)] + 1
            if not len(nodes):
                return edges[:level]
            states = matches.drop_null().to_numpy().astype(np.int64)
            edges[level] = _NO_PIECE
            edges[level, nodes] = ids[states]
        return edges


class Lattice:
    """Lattices for a batch of concatenated words with the given ``lengths``. Every symbol must itself be a piece."""

    def __init__(self, trie: PieceTrie, symbols: np.ndarray, lengths: np.ndarray):
        self._scores = trie.scores
        self._ends = np.cumsum(lengths + 1) - 1
        self._starts = self._ends - lengths
        self._edges = trie.edges(np.insert(symbols, np.cumsum(lengths), _WORD_END))
        self._lengths = np.arange(1, len(self._edges) + 1)[:, None]
        self._forward = np.zeros(self._edges.shape[1])

        nodes, ends = self._starts, self._ends
        for prefix_length in range(1, lengths.max(initial=0) + 1):
            is_active = nodes < ends
            nodes = nodes[is_active] + 1
            ends = ends[is_active]
            self._forward[nodes] = self._arrivals(nodes, prefix_length).max(axis=0)

    def best_paths(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the piece ids and score of each word's best path, and its margin over the second-best path.

        The margin is infinite if there is only one path. Ties are broken in favour of the longer final piece.
        """
        best_ids = np.full(len(self._forward), _NO_PIECE, np.int32)
        margins = np.full(len(self._ends), np.inf)
        words = np.arange(len(self._ends))
        nodes = self._ends
        while (remaining := nodes - self._starts[words]).any():
            words = words[remaining > 0]
            nodes = nodes[remaining > 0]
            path_scores = self._arrivals(nodes, remaining.max())
            lengths = (
                (path_scores == self._forward[nodes])
                * self._lengths[: len(path_scores)]
            ).max(axis=0)
            path_scores[lengths - 1, np.arange(len(nodes))] = -np.inf
            margins[words] = np.minimum(
                margins[words], self._forward[nodes] - path_scores.max(axis=0)
            )
            best_ids[nodes] = self._edges[lengths - 1, nodes]
            nodes = nodes - lengths
        is_piece = best_ids != _NO_PIECE
        offsets = sizes_to_offsets(is_piece)[np.append(self._starts, len(best_ids))]
        return (
            pa.ListArray.from_arrays(offsets, best_ids[is_piece]),
            self._forward[self._ends],
            margins,
        )

    def ranked_paths(self, word_index: int) -> Iterator[tuple[float, list[int]]]:
        """Yield ``(loss, ids)`` for every path of one word, best first. The loss is relative to the best path."""
        nodes = slice(self._starts[word_index], self._ends[word_index] + 1)
        forward = self._forward[nodes].tolist()
        edges = self._edges[:, nodes].T
        # On equal loss, expand the path closest to the start, so ties are explored depth-first, not breadth-first.
        counter = count()
        heap = [(0.0, len(forward) - 1, next(counter), None)]
        while heap:
            loss, node, _, suffix = heapq.heappop(heap)
            if node == 0:
                yield loss, list(_iter_path_pieces(suffix))
            for length, piece in enumerate(edges[node, :node].tolist(), start=1):
                if piece != _NO_PIECE:
                    edge_loss = (
                        forward[node]
                        - forward[node - length]
                        - self._scores.item(piece)
                    )
                    heapq.heappush(
                        heap,
                        (
                            loss + edge_loss,
                            node - length,
                            next(counter),
                            (piece, suffix),
                        ),
                    )

    def _arrivals(self, nodes: np.ndarray, max_length: int) -> np.ndarray:
        """Return the best path score to each node for each final piece length up to ``max_length``."""
        prefix_scores = self._forward.take(
            nodes - self._lengths[:max_length], mode="clip"
        )
        return prefix_scores + self._scores.take(
            self._edges[:max_length].take(nodes, axis=1)
        )


def _iter_path_pieces(path: tuple | None) -> Iterator[int]:
    while path:
        piece, path = path
        yield piece
