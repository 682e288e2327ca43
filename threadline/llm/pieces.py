"""The pieces of a SentencePiece model file with unigram scores."""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import sentencepiece

#: Stands for a blank in pieces; a text is given one blank in front.
BLANK = "\N{LOWER ONE EIGHTH BLOCK}"
#: By how much an unknown character scores below the rarest piece.
UNKNOWN_PENALTY = 10.0
#: Latin letters, which pieces seldom join to other characters.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"


class Pieces(NamedTuple):
    """``scores`` and ``ids`` of ordinary pieces, ``byte_ids`` of the 256 byte pieces, ``unknown`` score of a character that no piece covers.

    ``pre_tokens`` is a regular expression for stretches of a text, blanks in front, whose
    borders no piece crosses.
    """

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    unknown: float
    pre_tokens: str


def load_pieces(file: str) -> Pieces:
    """Read a model file with byte pieces.

    A byte-pair model has merge ranks for scores.  They become log probabilities by
    Zipf's law: the piece of rank r is taken to be r times rarer than the first.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    ids = range(model.get_piece_size())
    kept = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in kept}
    if all(x == int(x) for x in scores.values()):
        scores = {i: -math.log(rank) for rank, i in enumerate(sorted(kept, key=lambda i: (-scores[i], i)), 1)}
    crossing = re.compile(f"[{_LATIN}][^{_LATIN}]|[^{BLANK}{_LATIN}][{_LATIN}]|[^{BLANK}]{BLANK}")
    mixed = any(crossing.search(model.id_to_piece(i)) for i in kept)
    return Pieces(
        {model.id_to_piece(i): scores[i] for i in kept},
        {model.id_to_piece(i): i for i in kept},
        [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
        min(scores.values()) - UNKNOWN_PENALTY,
        " +[^ ]*|[^ ]+" if mixed else f" *[{_LATIN}]+| *[^ {_LATIN}]+| +",
    )
