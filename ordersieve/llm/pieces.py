"""Load the vocabulary from a SentencePiece model file."""

from dataclasses import dataclass
from functools import cache

import numpy as np
from sentencepiece import SentencePieceProcessor

WHITESPACE_MARKER = "▁"
NUM_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class PieceVocabulary:
    """The non-special pieces with their ``ids`` and ``scores``, and the id of each byte's fallback piece.

    In ``spellings``, the whitespace marker is replaced with a space.
    """

    spellings: tuple[str, ...]
    ids: tuple[int, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    size: int

    def alphabet(self) -> list[str]:
        """Return the sorted distinct characters that occur in the pieces."""
        return sorted(set("".join(self.spellings)))


@cache
def load_pieces(model_path: str) -> PieceVocabulary:
    """Load the vocabulary of a model that has byte fallback and no normalization other than prepending a space.

    Only the driver reads the file. Any other kind of model raises ``ValueError``.
    """
    model = SentencePieceProcessor(model_file=model_path)
    byte_ids = tuple(model.piece_to_id(f"<0x{value:02X}>") for value in range(256))
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{model_path} has no byte fallback")
    probe = " ﬁ  Ａ\tA "
    if model.normalize(probe).replace(WHITESPACE_MARKER, " ") != f" {probe}":
        raise ValueError(f"{model_path} normalises its input")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = tuple(
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    )
    pieces = tuple(
        model.id_to_piece(piece_id).replace(WHITESPACE_MARKER, " ") for piece_id in ids
    )
    return PieceVocabulary(
        pieces, ids, tuple(map(model.get_score, ids)), byte_ids, len(model)
    )


def utf8_lengths(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's UTF-8 length in bytes, which is also its number of byte fallback pieces."""
    return np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right")
