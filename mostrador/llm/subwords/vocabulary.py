"""Load a pretrained SentencePiece model into arrays and build piece lattices over texts."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from mostrador.llm.arrays import to_code_points

SPACE_MARKER = "▁"
NO_PIECE = -1
_CODE_POINT_COUNT = 0x110000
# Protobuf field numbers and enum values of the SentencePiece model format.
_TRAINER_SPEC, _MODEL_TYPE, _UNIGRAM, _BPE = 2, 3, 1, 2


class Vocabulary:
    """The pieces of a SentencePiece ``.model`` file, read on the driver and serialised with the tasks."""

    def __init__(self, path: str):
        proto = Path(path).read_bytes()
        model_type = (
            _read_protobuf_field(
                _read_protobuf_field(proto, _TRAINER_SPEC) or b"", _MODEL_TYPE
            )
            or _UNIGRAM
        )
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError(f"{path} is neither a unigram nor a BPE model.")
        self.is_bpe = model_type == _BPE
        self.processor = processor = SentencePieceProcessor(model_proto=proto)
        ids = list(range(processor.get_piece_size()))
        self.pieces: list[str] = processor.id_to_piece(ids)
        self.scores = np.array(processor.get_score(ids))
        self.unknown: int = processor.unk_id()
        self.byte_ids = np.flatnonzero(processor.is_byte(ids)).astype(np.int32)
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.ordinary = np.flatnonzero(
            ~np.any([is_special(ids) for is_special in special_checks], axis=0)
        )

        # Build a trie with edges keyed by (node, character). The edge at index i leads to node i + 1.
        trie_edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.ordinary:
            node = 0
            for character in self.pieces[piece]:
                node = trie_edges.setdefault(
                    node * _CODE_POINT_COUNT + ord(character), len(trie_edges) + 1
                )
            terminal_nodes.append(node)
        self._branches = pd.Index(np.fromiter(trie_edges, np.int64))
        self._piece_of_node = np.full(len(trie_edges) + 1, NO_PIECE, np.int32)
        self._piece_of_node[terminal_nodes] = self.ordinary
        self.longest = max(len(self.pieces[piece]) for piece in self.ordinary)
        self.splits_words = not any(
            SPACE_MARKER in self.pieces[piece].lstrip(SPACE_MARKER)
            for piece in self.ordinary
        )

    def pieces_at(self, code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the matching piece ids by start position (rows) and piece length (columns, starting at 1).

        Pieces never cross ``bounds``. An out-of-vocabulary character maps to ``unknown``, so a path always exists.
        """
        piece_ids = np.full((len(code_points), self.longest), NO_PIECE, np.int32)
        starts = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        ends = np.repeat(bounds[1:], np.diff(bounds))
        for depth in range(self.longest):
            nodes = (
                self._branches.get_indexer(
                    nodes * _CODE_POINT_COUNT + code_points[starts + depth]
                )
                + 1
            )
            piece_ids[starts, depth] = self._piece_of_node[nodes]
            active = (nodes > 0) & (starts + depth + 1 < ends)
            starts = starts[active]
            nodes = nodes[active]
            ends = ends[active]
        piece_ids[piece_ids[:, 0] == NO_PIECE, 0] = self.unknown
        return piece_ids


class Lattice:
    """Piece lattice over texts: their code ``points``, each text's ``bounds``, and the ``pieces`` at each position."""

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array):
        self.points, self.bounds = to_code_points(texts)
        self.pieces = vocabulary.pieces_at(self.points, self.bounds)


def lockstep_positions(starts: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Return one array per step, where array i holds the i-th position of every range that is long enough."""
    order = np.argsort(-sizes, kind="stable")
    active_counts = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
    return [starts[order[:count]] + step for step, count in enumerate(active_counts)]


def _read_protobuf_field(message: bytes, field_number: int) -> bytes | int | None:
    """Read one field of a protobuf message. Needed because SentencePiece does not expose the model type."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while message[offset] & 0x80:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
        offset += 1
        return value | message[offset - 1] << shift

    while offset < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            value = read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            value, offset = message[offset : offset + size], offset + size
        if field == field_number:
            return value
    return None
