"""Readers for the vocabulary files of published tokenizers. Files are read once, on the driver."""

import base64
import math
import os
from pathlib import Path

import sentencepiece

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# SentencePiece encodes a space as this character.
SPACE_MARK = "▁"


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a mapping from token to rank. Ranks are also the token IDs."""
    lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_piece_scores(path: str | Path) -> dict[str, float]:
    """Read the log probability of each non-special piece in a SentencePiece model.

    Unigram models store these directly. BPE models only store ranks, so probabilities are estimated with Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    pieces = [
        model.id_to_piece(piece_id).replace(SPACE_MARK, " ") for piece_id in normal_ids
    ]
    scores = [model.get_score(piece_id) for piece_id in normal_ids]
    if all(score.is_integer() for score in scores):
        harmonic_sum = sum(1 / rank for rank in range(1, len(pieces) + 1))
        scores = [-math.log(rank * harmonic_sum) for rank in range(1, len(pieces) + 1)]
    return dict(zip(pieces, scores))
