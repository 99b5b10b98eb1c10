"""Token identifiers from a public vocabulary file."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken

# Splits a text into the pieces that are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKEN = np.dtype("<u2")
# The splitting gives up on longer runs of blanks; these are encoded in pieces.
LONG_BLANKS = re.compile(r"(\s{900000})")


class Tokenizer:
    """Byte-pair encoding by a rank file of at most 65,536 ids.

    ``end`` is the end-of-document id: the first one that the file leaves free.
    """

    def __init__(self, ranks: str):
        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.end = max(table.values()) + 1
        if self.end >= 1 << 16:
            raise ValueError("the vocabulary needs more than 16 bits")
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for NULL or an empty text."""
        pieces = map(self.encoding.encode_ordinary, LONG_BLANKS.split(text or ""))
        return np.concatenate([np.array(ids, dtype=TOKEN) for ids in pieces])


_loaded: dict[str, Tokenizer] = {}


def tokenizer(ranks: str) -> Tokenizer:
    """The tokenizer of a rank file, loaded once per Python process."""
    if ranks not in _loaded:
        _loaded[ranks] = Tokenizer(ranks)
    return _loaded[ranks]


def default_ranks() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
