"""Count tokens by section of a document, from one encoding of the whole document.

Encoding sections one by one would miscount: a token may reach across a border. Here each
document is encoded once, the tokens' spans are joined to the spans of its sections, and a
token that crosses a border belongs to the section that holds its first character. So the counts of a document's sections add up to the tokens of the document.

Sections are the document's lines, grouped into sections of at least ``least`` characters;
a section ends with a line break. Null texts count as empty; an empty text has one empty
section without tokens. Repeated rows are counted one by one. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hirebook.llm.byte_bpe import ByteEncoder
from hirebook.llm.common import in_portions, text_or_empty


def section_starts(text: str, least: int) -> list[int]:
    """Where each section begins; the first at 0."""
    starts, at = [0], text.find("\n", least - 1)
    while 0 <= at < len(text) - 1:
        starts.append(at + 1)
        at = text.find("\n", at + least)
    return starts


def tokens_by_section(token_starts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Interval join of both sorted lists: tokens whose first character is in each section."""
    first = np.searchsorted(token_starts, starts, side="left")
    return np.diff(np.append(first, len(token_starts)))


def count_tokens(docs: DataFrame, tokenizer_file: str, least: int = 1000) -> DataFrame:
    """doc_id, section, its first character and length, and its tokens."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(spec.value)
        for batch in in_portions(batches, "text"):
            ids, number, begin, length, tokens = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                starts = section_starts(text, least)
                lengths = np.diff([*starts, len(text)]).tolist()
                in_bytes = np.cumsum([0, *(len(text[a:a + n].encode()) for a, n in zip(starts, lengths))])[:-1]
                ids += [row] * len(starts)
                number += range(len(starts))
                begin += starts
                length += lengths
                tokens += tokens_by_section(encoder.starts(encoder.encode(text, specials=False)), in_bytes).tolist()
            yield pa.record_batch([batch.column("doc_id").take(pa.array(ids, pa.int64())), pa.array(number, pa.int32()),
                                   pa.array(begin, pa.int64()), pa.array(length, pa.int64()), pa.array(tokens, pa.int64())],
                                  names=["doc_id", "section", "first_char", "n_chars", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        count, f"doc_id {id_type}, section int, first_char long, n_chars long, n_tokens long")
