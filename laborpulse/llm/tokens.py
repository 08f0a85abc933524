"""Token ids of texts under a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoder(folder: str, name: str = "byte_bpe_50k") -> tiktoken.Encoding:
    """The vocabulary ``name``.tiktoken in ``folder``; its end-of-text mark is the id after the last rank."""
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


@lru_cache(maxsize=2)
def _patient_encoder(folder: str, name: str = "byte_bpe_50k") -> Tokenizer:
    """The same vocabulary in a slower library, which reads runs of any length."""
    return Tokenizer.from_file(os.path.join(folder, f"{name}.json"))


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """Ids of a text, as ``uint32``; its end-of-text marks are single ids."""
    try:
        return encoder(folder).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:  # about a million white-space characters in a row exceed the pattern's stack
        return np.array(_patient_encoder(folder).encode(text, add_special_tokens=False).ids, np.uint32)
