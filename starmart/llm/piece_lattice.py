"""A lattice of all segmentations of a batch of texts, with vectorised path sampling.

Texts are split between adjacent bytes that no piece can span. The resulting *chunks* are segmented
independently and deduplicated, so identical chunks share one sublattice. A node is a byte position
in a distinct chunk. Nodes are numbered by their distance from the chunk's end, so that each step of
the backward pass covers one contiguous range.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.packed import offsets, offsets_to_group_ids
from starmart.llm.piece_vocabulary import Vocabulary

# Byte length of a UTF-8 character, indexed by its leading byte.
_CHARACTER_BYTES = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10]).astype(np.uint8)


class Lattice:
    """A segmentation lattice where node ``n`` has edges ``first_edge[n]:first_edge[n + 1]``.

    Each edge has a ``piece`` id and a ``length`` in bytes. Its ``log_prob`` is conditional on a
    segmentation reaching the source node. Piece scores are multiplied by ``alpha``.
    """

    def __init__(
        self, vocabulary: Vocabulary, texts: Sequence[bytes], alpha: float
    ) -> None:
        self.text_bounds = offsets([len(text) for text in texts])
        unique_chunks = self._cut_into_chunks(
            vocabulary, np.frombuffer(b"".join(texts), np.uint8)
        )
        lengths = pc.binary_length(unique_chunks).to_numpy()
        self._levels = offsets(np.bincount(lengths, minlength=1)[::-1].cumsum()[::-1])
        distances = offsets_to_group_ids(self._levels)
        chunk_ids = np.arange(len(distances)) - self._levels[distances]
        data = np.frombuffer(unique_chunks.buffers()[2] or b"", np.uint8)
        matches = list(
            self._matches(vocabulary, data, offsets(lengths)[chunk_ids + 1] - distances)
        )

        degrees = np.zeros(len(distances), np.int32)
        for _, nodes, _ in matches:
            degrees[nodes] += 1
        self.first_edge = offsets(degrees)
        self.piece, self.length, self._target = np.empty(
            (3, self.first_edge[-1]), np.int32
        )
        write_offsets = self.first_edge[1:].copy()
        for length, nodes, piece_ids in matches:
            edges = write_offsets[nodes] = write_offsets[nodes] - 1
            self.piece[edges], self.length[edges] = piece_ids, length
            self._target[edges] = (
                self._levels[distances[nodes] - length] + chunk_ids[nodes]
            )

        self.log_prob = self._conditioned(alpha * vocabulary.log_probs[self.piece])
        self._cumulative = self._accumulated(np.exp(self.log_prob), degrees)

    def alternatives(self, edge: int) -> range:
        """Return all outgoing edges of the source node of ``edge``."""
        node = np.searchsorted(self.first_edge, edge, "right") - 1
        return range(self.first_edge[node], self.first_edge[node + 1])

    def complete(
        self, start_offsets: np.ndarray, uniforms: np.ndarray
    ) -> list[np.ndarray]:
        """Sample a path of edges for each text, from a byte offset in the batch to the text's end.

        ``uniforms`` holds one uniform random number per byte, which selects the outgoing edge if
        the path visits that position.
        """
        positions = np.maximum(
            self._chunk_bounds[:-1], start_offsets[self._text_of_chunk]
        )
        distances = self._chunk_bounds[1:] - positions
        active = np.flatnonzero(distances > 0)
        positions = positions[active]
        nodes = self._levels[distances[active]] + self._distinct[active]
        sampled_edges = np.full(len(uniforms), -1)
        while len(nodes):
            edges = self.first_edge[nodes]
            draws = uniforms[positions]
            pending = np.flatnonzero(draws >= self._cumulative[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] >= self._cumulative[edges[pending]]]
            sampled_edges[positions] = edges
            nodes = self._target[edges]
            active = np.flatnonzero(nodes >= self._levels[1])
            positions = positions[active] + self.length[edges[active]]
            nodes = nodes[active]
        starts = np.flatnonzero(sampled_edges >= 0)
        return np.split(
            sampled_edges[starts], np.searchsorted(starts, self.text_bounds[1:-1])
        )

    def _cut_into_chunks(self, vocabulary: Vocabulary, data: np.ndarray) -> pa.Array:
        """Split the data, index the chunks, and return the distinct ones, longest first."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joinable[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[self.text_bounds] = True
        self._chunk_bounds = np.flatnonzero(is_boundary)
        self._text_of_chunk = offsets_to_group_ids(
            np.searchsorted(self._chunk_bounds, self.text_bounds)
        )
        buffers = [None, pa.py_buffer(self._chunk_bounds), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(self._chunk_bounds) - 1, buffers
        )
        encoded = chunks.dictionary_encode()
        order = np.argsort(-pc.binary_length(encoded.dictionary).to_numpy())
        self._distinct = np.argsort(order)[encoded.indices.to_numpy()]
        return encoded.dictionary.take(order)

    def _matches(
        self, vocabulary: Vocabulary, data: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start nodes, piece ids) for each match length, then the byte fallbacks."""
        trie = vocabulary.trie
        non_terminal = np.arange(self._levels[1], len(positions))
        char_lengths = np.zeros(len(positions), np.uint8)
        char_lengths[non_terminal] = _CHARACTER_BYTES[data[positions[non_terminal]]]
        nodes = non_terminal
        states = np.zeros(len(non_terminal), np.intp)
        for length in range(1, len(self._levels) - 1):
            first_eligible = np.searchsorted(nodes, self._levels[length])
            nodes = nodes[first_eligible:]
            parents = states[first_eligible:]
            states = (
                trie.base[parents].astype(np.intp)
                + data[positions[nodes] + (length - 1)]
            )
            valid = np.flatnonzero(trie.parent[states] == parents)
            if not len(valid):
                break
            nodes, states = nodes[valid], states[valid]
            piece_ids = trie.piece[states]
            match_indices = np.flatnonzero(piece_ids >= 0)
            matched_nodes = nodes[match_indices]
            char_lengths[matched_nodes[char_lengths[matched_nodes] == length]] = 0
            yield length, matched_nodes, piece_ids[match_indices]
        fallback_nodes = np.flatnonzero(char_lengths)
        yield 1, fallback_nodes, vocabulary.byte_ids[data[positions[fallback_nodes]]]

    def _conditioned(self, scores: np.ndarray) -> np.ndarray:
        """Run the backward pass, turning edge scores into conditional log-probabilities."""
        log_beta = np.zeros(self._levels[-1])
        for start, end in pairwise(self._levels[1:].tolist()):
            bounds = self.first_edge[start : end + 1]
            edges = slice(bounds[0], bounds[-1])
            group_starts = bounds[:-1] - bounds[0]
            degrees = bounds[1:] - bounds[:-1]
            logits = scores[edges] + log_beta[self._target[edges]]
            max_logit = np.maximum.reduceat(logits, group_starts)
            logits -= max_logit.repeat(degrees)
            log_sum = np.log(np.add.reduceat(np.exp(logits), group_starts))
            log_beta[start:end], scores[edges] = (
                max_logit + log_sum,
                logits - log_sum.repeat(degrees),
            )
        return scores

    def _accumulated(
        self, probabilities: np.ndarray, degrees: np.ndarray
    ) -> np.ndarray:
        """Compute each node's edge CDF, ending in infinity to guard against rounding errors."""
        for position in range(1, degrees.max(initial=0) - 1):
            edges = self.first_edge[np.flatnonzero(degrees > position + 1)] + position
            probabilities[edges] += probabilities[edges - 1]
        probabilities[self.first_edge[self._levels[1] + 1 :] - 1] = np.inf
        return probabilities
