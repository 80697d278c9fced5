"""Byte-level BPE from a tokenizer file, fast enough for whole corpora.

The file's own vocabulary is loaded into the quicker of two installed BPE
libraries, which gives the same ids; texts it refuses go to the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: How the file's pre-tokenizer splits a text before merging.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = 1 << 20


def _byte_of() -> dict[str, int]:
    """The byte that each character of the vocabulary stands for: printable
    bytes stand for themselves, others for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def pieces(text: str) -> Iterator[str]:
    """A very long text in parts, cut before blanks where no token can span."""
    at = 0
    while len(text) - at > _PIECE:
        cut = text.find(" ", at + _PIECE)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut
    yield text[at:] if at else text


class ByteBpe:
    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        splitter = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        bytes_of = _byte_of()
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(bytes_of[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        self.path, self.size = path, 1 + max([*ranks.values(), *self.special.values()])
        self._encoding = tiktoken.Encoding("file", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=self.special)
        self._other = None

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; special strings in it become their ids."""
        parts = []
        for part in pieces(text):
            try:
                parts.append(self._encoding.encode_to_numpy(part, allowed_special="all"))
            except ValueError:  # endless white space exhausts its pattern matcher
                from tokenizers import Tokenizer

                self._other = self._other or Tokenizer.from_file(self.path)
                parts.append(np.array(self._other.encode(part, add_special_tokens=False).ids, np.uint32))
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


@lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    """The tokenizer, once per process."""
    return ByteBpe(path)


def default_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
