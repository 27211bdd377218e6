"""Rearrange texts so that a model learns to fill in a missing middle, and put them back.

A text is cut twice, at places drawn from its doc_id, into prefix, middle and suffix. Each
part gets a sentinel in front, in one buffer, and one rotation brings the parts into the
order to learn: prefix, suffix, middle, or suffix, prefix, middle. A rotation exchanges two
neighbouring stretches by three reversals, inside the buffer. The same rotation with the cut
seen from the other side undoes it, so the exact text comes back from the output alone.

Cuts fall between units: runs of ASCII letters, and all other characters one by one. Some
texts stay plain: a drawn share, empty texts, and texts that hold a sentinel themselves.

Null texts count as empty. The draw depends on the seed and doc_id only, so repeated rows are
treated alike, a null doc_id is drawn as an empty one, and reruns agree. Further columns are
left out. An empty table gives an empty result. A text of any length is one buffer, of which
a task holds a few copies at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hirebook.llm.common import in_portions, text_or_empty

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def characters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 begin a character."""
    return (data & 0xC0) != 0x80


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where each unit begins, in bytes."""
    letters = LETTER[data]
    begins = characters(data)
    begins[1:] &= ~(letters[1:] & letters[:-1])
    return np.flatnonzero(begins)


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange ``buffer[start:cut]`` and ``buffer[cut:end]`` in place by three reversals."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearrange(text: bytes, draws: list[int], plain_percent: int, suffix_first_percent: int) -> tuple:
    """Number of units, form, characters of prefix and middle, and the output."""
    data = np.frombuffer(text, np.uint8)
    starts = unit_starts(data)
    n = len(starts)
    if not text or draws[2] % 100 >= 100 - plain_percent or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = (int(starts[k]) if k < n else len(text) for k in sorted(d % (n + 1) for d in draws[:2]))
    buffer = bytearray().join([PREFIX, text[:first], MIDDLE, text[first:second], SUFFIX, text[second:]])
    middle_at, suffix_at = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    suffix_first = draws[3] % 100 < suffix_first_percent
    rotate(buffer, 0 if suffix_first else middle_at, suffix_at, len(buffer))
    lengths = (int(np.count_nonzero(characters(part))) for part in (data[:first], data[first:second]))
    return n, "spm" if suffix_first else "psm", *lengths, bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` made ``output`` from."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    if form == "spm":
        rotate(buffer, 0, buffer.index(PREFIX), len(buffer))
    else:
        rotate(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(sentinel)
        del buffer[at:at + len(sentinel)]
    return bytes(buffer)


def rearranged(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """doc_id, number of units n, form (plain, psm or spm), prefix_chars, middle_chars, output.

    ``suffix_first_percent`` is the share of spm among the texts that are not plain.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_portions(batches, "text"):
            texts, digests = rows.column("text").to_pylist(), rows.column("digest").to_pylist()
            draws = ([int(d[i:i + 8], 16) for i in range(0, 32, 8)] for d in digests)
            parts = zip(*(rearrange(t, d, plain_percent, suffix_first_percent) for t, d in zip(texts, draws)))
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([rows.column("doc_id"), *map(pa.array, parts, types)],
                                  names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return docs.select("doc_id", text_or_empty().cast("binary").alias("text"), F.sha2(key, 256).alias("digest")) \
        .mapInArrow(cut, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output binary") \
        .withColumn("output", F.col("output").cast("string"))


def restored(rearranged_docs: DataFrame) -> DataFrame:
    """The rows of :func:`rearranged` with the original text, rebuilt from output and form."""
    fields = rearranged_docs.schema.names

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_portions(batches, "output"):
            pairs = zip(rows.column("output").cast(pa.binary()).to_pylist(), rows.column("form").to_pylist())
            texts = pa.array([restore(o, f) for o, f in pairs], pa.binary())
            yield pa.record_batch([*map(rows.column, fields), texts], names=[*fields, "text"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rearranged_docs.schema)
    return rearranged_docs.mapInArrow(rebuild, f"{columns}, text binary") \
        .withColumn("text", F.col("text").cast("string"))


def digests(restored_docs: DataFrame) -> DataFrame:
    """Digests of output and restored text in place of both."""
    return restored_docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                                F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
