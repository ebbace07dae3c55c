"""Byte-level token ids of texts of any shape, fast."""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tillroll.llm.token_counts import byte_letters

# How the vocabulary's tokenizer splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder gives up on longer runs of white space.
_LONGEST_BLANK = 500_000


def _has_long_blank(text: str) -> bool:
    return len(text) > _LONGEST_BLANK and any(
        blank.end() - blank.start() > _LONGEST_BLANK for blank in re.finditer(r"\s+", text)
    )


class ByteTokenizer:
    """The byte-level tokenizer of a JSON file; its ids are in the order of its merges.

    Special tokens in a text become their own ids with ``special``, and are ordinary text without.
    """

    def __init__(self, path: str):
        self._path = path
        letters = byte_letters()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in p): i for p, i in content["model"]["vocab"].items() if p not in special}
        self._fast = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        named = {i: name.encode() for name, i in special.items()} | {i: token for token, i in ranks.items()}
        self.tokens = [named.get(i, b"") for i in range(max(named) + 1)]  # the bytes of each id

    @cached_property
    def _slow(self) -> Tokenizer:
        return Tokenizer.from_file(self._path)

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """The ids of ``text``, without any token that is not in it."""
        if _has_long_blank(text):
            self._slow.encode_special_tokens = not special
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())


@lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, read once a worker."""
    return ByteTokenizer(path)
