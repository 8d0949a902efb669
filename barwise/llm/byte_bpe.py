"""Byte-level BPE encoders that take any text, however long its runs of white space.

The vocabulary comes from a ``.tiktoken`` file (base64 token and rank on each line) or
from the ``vocab`` of a byte-level tokenizer's JSON file, where ids are ranks too.
"""

from __future__ import annotations

import base64
import json
import re

import tiktoken

#: How byte-level BPE vocabularies of this family cut text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of Unicode white space on which the pattern's look-ahead would exhaust its stack.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def byte_characters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies.

    Bytes that are printable in Latin-1 stand for themselves, the others take the
    characters from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and rank of every ordinary token in a vocabulary file."""
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    special = {token["content"] for token in tokenizer.get("added_tokens", [])}
    byte = byte_characters()
    vocabulary = tokenizer["model"]["vocab"].items()
    return {bytes(map(byte.__getitem__, token)): rank for token, rank in vocabulary if token not in special}


class ByteEncoder:
    """Encodes texts without special tokens; their strings are ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._piece = tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``.

        The split pattern makes a run of white space one piece, but leaves its last
        character to what follows. Long runs are cut out and encoded as that piece.
        """
        ids, done = [], 0
        for run in LONG_SPACE.finditer(text):
            stop = run.end() - (run.end() < len(text))
            ids += self._encoding.encode_ordinary(text[done : run.start()])
            ids += self._piece.encode_ordinary(text[run.start() : stop])
            done = stop
        return ids + self._encoding.encode_ordinary(text[done:]) if done else self._encoding.encode_ordinary(text)
