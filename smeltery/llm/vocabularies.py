"""Load the vocabulary files of existing tokenizers. The files are only needed on the driver."""

import base64
import math
import os
from collections import Counter
from pathlib import Path

from sentencepiece import SentencePieceProcessor


def get_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory) / name


def load_merge_ranks(path: Path | str) -> dict[bytes, int]:
    """Load the token-to-rank mapping of a byte-level BPE vocabulary in tiktoken format."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def load_piece_weights(path: Path | str) -> dict[bytes, float]:
    """Load a SentencePiece model's pieces as UTF-8 bytes, with weights proportional to probability.

    A unigram model's scores are log probabilities. A BPE model's scores are integers that only rank
    the pieces, so their weights are derived from the ranks using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    piece_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    piece_ids.sort(key=model.get_score, reverse=True)
    scores_are_ranks = all(model.get_score(i).is_integer() for i in piece_ids)
    weights = Counter()
    for rank, i in enumerate(piece_ids, start=1):
        piece_bytes = (
            model.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
        )
        weights[piece_bytes] += (
            1 / rank if scores_are_ranks else math.exp(model.get_score(i))
        )
    return dict(weights)
