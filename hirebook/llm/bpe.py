"""Byte-pair encoding and decoding of whole texts, exactly as the tokenizer's own library does.

White space always ends a token here, so a text is the sequence of its words, and words
repeat: each task encodes a word, and each of its letter and sign groups, once and looks it
up afterwards. A long text without
white space has no such cuts. Its pieces are encoded side by side and concatenated as a
tree: around each join a growing window is encoded anew until its first and last tokens
agree with the tokens on either side. Neighbouring tokens that a valid encoding can hold
next to each other stay valid, so the result equals the encoding of the whole.

Null texts count as empty and have no tokens. Special tokens written out in a text are
recognised as the library recognises them. An empty table gives an empty result.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer, pre_tokenizers

ROWS_AT_ONCE = 500
CACHED_WORDS = 150_000
# Characters whose class or composition could differ between libraries; Latin letters are settled.
UNSETTLED = regex.compile("[^\\x00-\\x1b\\x20-\\u024f]")


def packed(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


class WordEncoder:
    """Encodes words with a tokenizer that drops white space and marks the ends of words."""

    def __init__(self, spec: str, leaf: int = 2048) -> None:
        whole = json.loads(spec)
        if whole["decoder"] is not None or not whole["model"]["end_of_word_suffix"]:
            raise ValueError("the tokenizer must mark the ends of words and have no decoder")
        self.leaf = leaf
        self.suffix = whole["model"]["end_of_word_suffix"]
        self.whole = Tokenizer.from_str(spec)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.closed = self._bare(whole)
        self.open = self._bare(whole | {"model": whole["model"] | {"end_of_word_suffix": None}})
        self.specials = [t["content"] for t in whole["added_tokens"]]
        self.words: dict[bytes, tuple[bytes, str]] = {}
        self.groups: dict[str, tuple[bytes, str]] = {}
        plain = [n["type"] for n in (whole["normalizer"] or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
        self.pattern = regex.compile(whole["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]) if plain else None
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    @staticmethod
    def _bare(spec: dict) -> Tokenizer:
        """The model alone: what it gets is one word, whatever it holds."""
        return Tokenizer.from_str(json.dumps(spec | {"added_tokens": [], "normalizer": None, "pre_tokenizer": None}))

    def group(self, group: str) -> tuple[bytes, str]:
        """Ids and joined tokens of one letter or sign group in lower case."""
        found = self.groups.get(group)
        if not found:
            if len(self.groups) >= CACHED_WORDS:
                self.groups.clear()
            tokens = self.closed.model.tokenize(self.as_bytes.pre_tokenize_str(group)[0][0])
            found = self.groups[group] = packed([t.id for t in tokens]), " ".join(t.value for t in tokens)
        return found

    def word(self, word: bytes) -> tuple[bytes, str]:
        """Ids and joined tokens of a new stretch without ASCII white space."""
        text = word.decode(errors="replace")
        if any(s in text for s in self.specials) or len(text) <= self.leaf and (not self.pattern or UNSETTLED.search(text)):
            encoded = self.whole.encode(text, add_special_tokens=False)
            found = packed(encoded.ids), " ".join(encoded.tokens)
        elif len(text) <= self.leaf:
            groups = [self.group(g) for g in self.pattern.findall(text.lower())]
            found = groups[0] if len(groups) == 1 else (b"".join([g[0] for g in groups]), " ".join([g[1] for g in groups]))
        else:
            pieces = self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(text))
            tokens = [t for piece, _ in pieces for t in self.long_word(piece)]
            found = packed(map(self.whole.token_to_id, tokens)), " ".join(tokens)
        if len(word) <= 64:
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
            self.words[word] = found
        return found

    def long_word(self, piece: str) -> list[str]:
        """Tokens of one word of any length, by tree concatenation."""
        cuts = range(0, len(piece), self.leaf)
        leaves = [piece[i:i + self.leaf] for i in cuts]
        parts = [e.tokens for e in self.open.encode_batch(leaves[:-1], add_special_tokens=False)]
        parts.append(self.closed.encode(leaves[-1], add_special_tokens=False).tokens)
        while len(parts) > 1:
            joined = [self.concatenate(parts[i], parts[i + 1], i + 2 == len(parts)) for i in range(0, len(parts) - 1, 2)]
            parts = joined + parts[len(joined) * 2:]
        return parts[0]

    def concatenate(self, left: list[str], right: list[str], last: bool) -> list[str]:
        """Tokens of two neighbouring stretches; ``last`` if the word ends after ``right``."""
        width = 4
        while True:
            a, b = left[-width:], right[:width]
            to_end = last and len(b) == len(right)
            text = "".join(a + b)
            between = (self.closed.encode(text.removesuffix(self.suffix), add_special_tokens=False) if to_end
                       else self.open.encode(text, add_special_tokens=False)).tokens
            if (len(a) == len(left) or between[0] == a[0]) and (len(b) == len(right) or between[-1] == b[-1]):
                return left[:-width] + between + right[width:]
            width *= 2

    def encode(self, text: bytes) -> tuple[bytes, str]:
        """Ids, as packed integers, and decoded text of a whole text."""
        known, new = self.words.get, self.word
        words = [known(w) or new(w) for w in text.split()]
        return b"".join([ids for ids, _ in words]), " ".join([tokens for ids, tokens in words if ids])


def encoded(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, token ids and decoded text of each document.

    The tokenizer's file is read where the job starts and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or WordEncoder(spec.value)
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids, texts = zip(*(encoder.encode(t or b"") for t in rows.column("text").cast(pa.binary()).to_pylist()))
                ends = (np.cumsum([0, *map(len, ids)]) // 4).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(ends), values),
                                       "decoded": pa.array(texts, pa.string())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>, decoded string")


def digests(tokens: DataFrame) -> DataFrame:
    """Number of tokens and SHA-256 digests of the ids and of the decoded text."""
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
