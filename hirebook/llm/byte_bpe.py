"""Byte-level BPE encoding, exactly as the tokenizer's own library does, at several times its speed."""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How the tokenizer splits a text before it merges bytes.
SPLITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteEncoder:
    """Encodes as the tokenizer's own library does, by the faster library for byte-level BPE.

    Both agree if merges are numbered in order and every token comes back whole, which is
    tested here. Texts with white space too long for the faster one go to the other.
    """

    def __init__(self, spec: str) -> None:
        whole = json.loads(spec)
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        vocabulary = whole["model"]["vocab"]
        merged = ("".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in whole["model"]["merges"])
        settings = whole["pre_tokenizer"] | {"trim_offsets": None}
        if whole["normalizer"] or settings != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": None, "use_regex": True} \
                or any(vocabulary[token] != 256 + i for i, token in enumerate(merged)) \
                or any([t.id for t in self.library.model.tokenize(token)] != [i] for token, i in vocabulary.items()):
            raise ValueError("the tokenizer must be a plain byte-level BPE whose merges are numbered in order")
        # The vocabulary writes printable bytes as themselves and the others as the letters from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        letters = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLITS, mergeable_ranks=ranks,
                                      special_tokens={t["content"]: t["id"] for t in whole["added_tokens"]})
        self.lengths = np.zeros(self.fast.n_vocab, np.int64)
        for token, i in [*ranks.items(), *((t["content"].encode(), t["id"]) for t in whole["added_tokens"])]:
            self.lengths[i] = len(token)

    def encode(self, text: str, specials: bool = True) -> np.ndarray:
        """Token ids. ``specials``: whether special tokens written out in a text are recognised."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all" if specials else set(), disallowed_special=())
        except ValueError:
            self.library.encode_special_tokens = not specials
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)

    def starts(self, ids: np.ndarray) -> np.ndarray:
        """Where each token of a text begins, in bytes."""
        lengths = self.lengths[ids]
        return np.cumsum(lengths) - lengths
