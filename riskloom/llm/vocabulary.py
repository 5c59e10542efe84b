"""Byte-level BPE vocabulary files (``tokenizers`` JSON)."""

from __future__ import annotations

import json
import os

#: Splits a text into the words that merges never cross.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_path() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_char() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves, others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens as bytes by id, merges as pairs of ids, and the special tokens.

    Ids must follow the order of the merges, as in all files of this kind.
    """

    def __init__(self, text: str):
        data = json.loads(text)
        byte = _byte_of_char()
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        ids = {token: i for token, i in data["model"]["vocab"].items() if token not in special}
        self.special: dict[str, int] = special
        self.tokens: dict[int, bytes] = {i: bytes(byte[c] for c in token) for token, i in ids.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"])
        self.merges: dict[int, tuple[int, int]] = {ids[a + b]: (ids[a], ids[b]) for a, b in pairs}
        if list(self.merges) != sorted(self.merges):
            raise ValueError("token ids don't follow the order of the merges")

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())
