"""Token ids of texts by a public byte-level vocabulary."""

from __future__ import annotations

import base64

import numpy as np
import tiktoken

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Byte-level BPE ids, of type ``dtype``: two bytes each if the vocabulary has at most 65,536 ids, otherwise four.

    ``ranks_file`` holds the vocabulary as lines of a base64 token and its rank.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.dtype = np.dtype("<u2" if max(ranks.values()) < 1 << 16 else "<u4")

    def __call__(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text), self.dtype)
