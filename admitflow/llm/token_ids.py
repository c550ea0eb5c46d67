"""Token ids of whole texts in a byte-level BPE vocabulary (a tokenizers JSON file).

The ids are those of the tokenizers library for the same file with
``add_special_tokens=False``. The file's vocabulary is loaded into tiktoken,
whose encoder needs about a quarter of the time; the tests hold the two against
each other. Strings of special tokens in a text become those tokens, as the
library does by default.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np

#: The split pattern that byte-level vocabularies of this family share.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_json(file_name: str, folder: str | None = None) -> str:
    """A tokenizer file's content, to be sent to the tasks; the folder defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(encoding="utf-8")


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters stand for their own Latin-1 byte; the other bytes are
    numbered in order from code point 256.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


class TextEncoder:
    """Encodes texts into arrays of unsigned 32-bit ids."""

    def __init__(self, tokenizer: str):
        import tiktoken

        content, byte = json.loads(tokenizer), byte_of_character()
        special = {x["content"]: x["id"] for x in content["added_tokens"]}
        vocabulary = {t: k for t, k in content["model"]["vocab"].items() if t not in special}
        ranks = {bytes(byte[c] for c in token): k for token, k in vocabulary.items()}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> np.ndarray:
        """A null text counts as empty."""
        return self.encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4", copy=False)
