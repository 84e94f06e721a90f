"""Token ids of texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

#: How the vocabulary's tokenizer splits a text before merging, and its only special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
RANKS = "byte_bpe_50k.tiktoken"
#: Closes every document.
LAST_ID = 0


def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def _encoding(folder: str):
    import tiktoken

    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def document_ids(text: str | None, folder: str) -> array:
    """The ids of a whole text (null: none) and the closing id, as unsigned 32-bit integers."""
    encoding = _encoding(folder)
    text = text or ""
    ids = encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text)
    ids.append(LAST_ID)
    return array("I", ids)
