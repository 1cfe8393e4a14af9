"""SentencePiece BPE vocabulary and lookup tables for use in Spark queries and tasks."""

from __future__ import annotations

import heapq
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from sentencepiece import SentencePieceProcessor

DEFAULT_FILE = "piece_bpe_32k.model"
# SentencePiece encodes spaces as this character. It is replaced with a plain space on load.
SPACE_MARKER = "▁"
# Detects unsupported models: other model types, normalisation or no byte fallback change its ids.
PROBE_TEXT = " The  ﬁrst Ⅷ naïve tokenizations\t12\n\U0010fffd "


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary: piece ids, merge ranks, byte fallback ids and each id's decoded bytes."""

    ids: Mapping[str, int]
    ranks: Mapping[str, int]
    byte_ids: Sequence[int]
    surfaces: pa.BinaryArray

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a BPE model with byte fallback and no normalisation, or raise ``ValueError``.

        ``path`` defaults to ``DEFAULT_FILE`` in the ``$TOKENIZER_DIR`` directory.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        processor = SentencePieceProcessor(model_file=path)
        ids = {}
        byte_ids = [0] * 256
        surfaces = [b""] * processor.get_piece_size()
        for piece_id in range(len(surfaces)):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            if processor.is_byte(piece_id):
                surfaces[piece_id] = bytes.fromhex(piece[3:5])
                byte_ids[surfaces[piece_id][0]] = piece_id
            elif not (processor.is_control(piece_id) or processor.is_unknown(piece_id)):
                surfaces[piece_id], ids[piece] = piece.encode(), piece_id
        _, ranks = np.unique(
            [-processor.get_score(i) for i in ids.values()], return_inverse=True
        )
        model = cls(
            ids,
            dict(zip(ids, ranks.tolist(), strict=True)),
            byte_ids,
            pa.array(surfaces),
        )
        if model.encode_word(f" {PROBE_TEXT}") != processor.encode(PROBE_TEXT):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )
        return model

    def merge(self, word: str) -> tuple[list[str], list[tuple[int, int]]]:
        """Apply BPE to a word, returning its final symbols and each merge's (rank, boundary)."""
        symbols = dict(enumerate(word))
        prev_start = {i + 1: i for i in range(len(word))}
        heap, merges = [], []

        def push_candidate(boundary: int) -> None:
            if 0 < boundary < len(word):
                pair = symbols[prev_start[boundary]] + symbols[boundary]
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], boundary, pair))

        for boundary in range(len(word)):
            push_candidate(boundary)
        while heap:
            rank, boundary, pair = heapq.heappop(heap)
            start = prev_start[boundary]
            if boundary in symbols and symbols[start] + symbols[boundary] == pair:
                symbols[start] += symbols.pop(boundary)
                prev_start[start + len(pair)] = start
                merges.append((rank, boundary))
                push_candidate(start)
                push_candidate(start + len(pair))
        return list(symbols.values()), merges

    def encode_word(self, word: str) -> list[int]:
        """Encode a word as BPE token ids, with byte fallback for out-of-vocabulary characters."""
        ids = []
        for symbol in self.merge(word)[0]:
            fallback_ids = (self.byte_ids[byte] for byte in symbol.encode())
            ids += [self.ids[symbol]] if symbol in self.ids else fallback_ids
        return ids

    def joinable(self) -> np.ndarray:
        """Return a mask of the byte pairs that can be adjacent within a piece or character."""
        mask = np.zeros((256, 256), bool)
        mask[:, 0x80:0xC0] = True
        for piece in self.ids:
            piece_bytes = np.frombuffer(piece.encode(), np.uint8)
            mask[piece_bytes[:-1], piece_bytes[1:]] = True
        return mask


def decode_to_bytes(
    token_ids: pa.ListArray, surfaces: pa.BinaryArray
) -> pa.BinaryArray:
    """Decode each list of token ids to bytes. Null lists decode to empty bytes."""
    offsets = np.append(0, np.cumsum(token_ids.value_lengths().fill_null(0)))
    pieces = pa.ListArray.from_arrays(offsets, surfaces.take(token_ids.flatten()))
    return pc.binary_join(pieces, b"")
