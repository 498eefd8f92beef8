"""A SentencePiece vocabulary with piece probabilities and a trie for prefix matching."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from starmart.llm.packed import offsets

# SentencePiece's marker for a space in a piece, and its placeholder for a decoded unknown id.
_SPACE_MARK, _UNKNOWN = "▁", " ⁇ "


class Trie:
    """A double-array trie.

    Byte ``b`` transitions from state ``s`` to ``base[s] + b`` if that state's parent is ``s``.
    """

    def __init__(self, ids: Mapping[bytes, int]) -> None:
        transitions = defaultdict(set)
        for piece in ids:
            for length, byte in enumerate(piece):
                transitions[piece[:length]].add(byte)
        size = 512 + sum(
            max(labels) - min(labels) + 1 for labels in transitions.values()
        )
        self.base = np.zeros(size, np.int32)
        self.parent, self.piece = np.full((2, size), -1, np.int32)
        states, next_free = {b"": 0}, 256
        for prefix in sorted(transitions, key=len):
            labels, state = transitions[prefix], states[prefix]
            self.base[state] = base = next_free - min(labels)
            for byte in labels:
                child_prefix = prefix + bytes([byte])
                states[child_prefix] = base + byte
                self.parent[base + byte], self.piece[base + byte] = state, ids.get(
                    child_prefix, -1
                )
            next_free = base + max(labels) + 1


class Vocabulary:
    """The bytes and log-probability of each piece, indexed by id.

    ``byte_ids`` are the 256 fallback pieces, which encode out-of-vocabulary characters. Only
    ``normal_ids`` are matched against input text, which prevents control token injection.
    """

    def __init__(
        self,
        pieces: Sequence[bytes],
        log_probs: Sequence[float],
        normal_ids: Sequence[int],
        byte_ids: Sequence[int],
    ) -> None:
        self.pieces = pa.array([*pieces, _UNKNOWN.encode()], pa.binary())
        self.log_probs = np.array(log_probs)
        self.byte_ids = np.array(byte_ids, np.int32)
        self.trie = Trie({pieces[i]: i for i in normal_ids})
        byte_pairs = {
            pair for i in normal_ids for pair in zip(pieces[i], pieces[i][1:])
        }
        self.joinable = np.zeros(1 << 16, bool)
        self.joinable[[first << 8 | second for first, second in byte_pairs]] = True

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        """Load a SentencePiece model, which must have byte fallback.

        A unigram model's scores are log-probabilities. A BPE model only ranks its pieces, so they
        are assigned probabilities by Zipf's law, in the order in which they were learned.
        """
        model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot encode every text."
            )
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]

        pieces = {i: model.id_to_piece(i).replace(_SPACE_MARK, " ") for i in normal_ids}
        id_to_bytes = {i: text.encode() for i, text in pieces.items()}
        id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        id_to_bytes[model.unk_id()] = _UNKNOWN.encode()

        scores = np.array([model.get_score(i) for i in normal_ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(weights / weights.sum())
        log_probs = np.full(len(ids), scores.min())
        log_probs[normal_ids] = scores
        return cls(
            [id_to_bytes.get(i, b"") for i in ids], log_probs, normal_ids, byte_ids
        )

    def spell(self, sequences: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes. Null lists stay null; invalid ids decode as unknown."""
        unknown_id = len(self.pieces) - 1
        ids = sequences.flatten().fill_null(unknown_id).to_numpy()
        pieces = self.pieces.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        bounds = offsets(sequences.value_lengths().fill_null(0).to_numpy())
        piece_lists = pa.ListArray.from_arrays(bounds, pieces, mask=sequences.is_null())
        return pc.binary_join(piece_lists, b"")
