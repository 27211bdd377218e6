"""Draw the documents that look most like a target set, by importance resampling.

Every run of one or two consecutive words is a feature, and CRC-32 deals features to
buckets. A bucket's gain tells how much more frequent its features are among the target
texts than among the documents. A document's weight is its mean gain; noise drawn from its
doc_id is added, and the highest scores are a sample without replacement.

The checksums of all features of many texts are computed at once. A CRC-32 is the XOR of one
contribution for each byte, which depends on the byte and its distance from the end, and of
a constant for the length. So the contributions are looked up in one table and reduced over
the spans of the features. Spans longer than the table are reduced block by block, and each
block's result is carried over the block after it.

Words are runs of ASCII digits, ASCII letters in lower case, and all characters beyond ASCII.
Null texts have no words. Repeated rows count, and are drawn, one by one; documents of equal
score are taken by smaller doc_id, and by fewer features where a doc_id repeats. A null
doc_id gets the noise of an empty one. Further columns are left out. Without target texts all
gains follow from the documents alone; an empty table gives an empty result. A task works on
about 1 MB of text at a time, or on one longer text, of which it needs about thirty times the
size.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from hirebook.llm.common import in_portions, text_or_empty, written

SPACE = 32
# Each byte as it stands in a feature; bytes outside words become spaces.
IN_WORD = np.full(256, SPACE, np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    IN_WORD[_first:_last + 1] = np.arange(_first, _last + 1)
IN_WORD[0x41:0x5B] = np.arange(0x61, 0x7B)

DEPTH = 128


def contributions(depth: int) -> np.ndarray:
    """What each byte value adds to a CRC-32, by its distance from the end; row 1 is the last byte, row 0 is empty."""
    table = np.zeros((depth + 1, 256), np.uint32)
    table[1] = [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)]
    for row in range(1, depth):
        table[row + 1] = (table[row] >> 8) ^ table[1][table[row] & 0xFF]
    return table


TABLE = contributions(DEPTH)
CONSTANTS = np.array([zlib.crc32(bytes(n)) for n in range(DEPTH + 1)], np.uint32)


def folded_crc32(span: np.ndarray) -> int:
    """CRC-32 of a span longer than the table."""
    blocks = -(-len(span) // DEPTH)
    from_end = np.arange(len(span), 0, -1)
    cuts = np.maximum(0, len(span) - DEPTH * np.arange(blocks, 0, -1))
    parts = np.bitwise_xor.reduceat(TABLE[(from_end - 1) % DEPTH + 1, span], cuts).tolist()
    carry = [TABLE[DEPTH - i].tolist() for i in range(4)]
    state = 0
    for part in parts:
        state = part ^ carry[0][state & 255] ^ carry[1][state >> 8 & 255] ^ carry[2][state >> 16 & 255] ^ carry[3][state >> 24]
    return state ^ zlib.crc32(bytes(len(span)))


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for spans that follow each other with one byte between them."""
    lengths = ends - starts
    from_end = np.repeat(ends, lengths + 1) - np.arange(starts[0], ends[-1] + 1, dtype=np.int32)
    np.minimum(from_end, DEPTH, out=from_end)
    from_end *= 256
    from_end += data[starts[0]:ends[-1] + 1]
    found = np.bitwise_xor.reduceat(TABLE.ravel()[from_end], starts - starts[0]) ^ CONSTANTS[np.minimum(lengths, DEPTH)]
    for i in np.flatnonzero(lengths > DEPTH):
        found[i] = folded_crc32(data[starts[i]:ends[i]])
    return found


def features(texts: list[bytes], longest_run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words in each text; then, for every feature, its text's position in the list and its CRC-32."""
    data = IN_WORD[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    inside = data != SPACE
    after = np.concatenate(([False], inside[:-1]))
    begins = np.flatnonzero(inside & ~after)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    words = np.diff(np.searchsorted(begins, text_ends), prepend=0)
    data = data[inside | after]  # the words, each followed by one space
    ends = np.flatnonzero(data == SPACE).astype(np.int32)
    starts = np.concatenate(([0], ends[:-1] + 1)).astype(np.int32)[:len(ends)]
    text = np.repeat(np.arange(len(texts)), words)
    owners, sums = [text[:0]], [np.zeros(0, np.uint32)]
    for run in range(1, longest_run + 1):
        for phase in range(run):  # runs of one phase do not overlap
            last = ends[phase + run - 1::run]
            first = starts[phase::run][:len(last)]
            if len(last):
                owner = text[phase::run][:len(last)]
                whole = owner == text[phase + run - 1::run]
                owners.append(owner[whole])
                sums.append(crc32_of_spans(data, first, last)[whole])
    return words, np.concatenate(owners), np.concatenate(sums)


def bucket_counts(docs: DataFrame, buckets: int, longest_run: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; one number for each bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for rows in in_portions(batches, "text"):
            _, _, sums = features(rows.column("text").to_pylist(), longest_run)
            counts += np.bincount(sums % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in docs.select(text_or_empty().cast("binary").alias("text")) \
            .mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of smoothed frequencies, in thousandths."""
    all_docs, all_target, buckets = int(docs.sum()), int(target.sum()), len(docs)
    return np.array([math.floor(1000 * math.log((t + 1) * float(all_docs + buckets) / ((s + 1) * float(all_target + buckets))))
                     for s, t in zip(docs.tolist(), target.tolist())], np.int64)


def scored(docs: DataFrame, gains: np.ndarray, longest_run: int, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_portions(batches, "text"):
            words, owner, sums = features(rows.column("text").to_pylist(), longest_run)
            n = np.bincount(owner, minlength=rows.num_rows)
            total = np.bincount(owner, weights=shared.value[sums % len(shared.value)], minlength=rows.num_rows)
            weight = total.astype(np.int64) // np.maximum(n, 1)
            noise = [math.floor(-1000 * math.log(-math.log((int(d, 16) + 0.5) / 2**32))) for d in rows.column("draw").to_pylist()]
            yield pa.record_batch([rows.column("doc_id"), *map(pa.array, (words, n, weight, weight + np.array(noise)))],
                                  names=["doc_id", "n_words", "n_features", "weight", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return docs.select("doc_id", text_or_empty().cast("binary").alias("text"), F.substring(F.sha2(key, 256), 1, 8).alias("draw")) \
        .mapInArrow(score, f"doc_id {id_type}, n_words long, n_features long, weight long, score long")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
              buckets: int = 10_000, longest_run: int = 2, seed: int = 7) -> DataFrame:
    """Every document's n_words, n_features, weight, score, and its rank if it is drawn (else null).

    Drawn are ``percent`` of the documents with at least ``least_words`` words. Scores are
    whole numbers from a fixed range, so a document's rank is the number of higher scores,
    from a small table, plus its place among equal ones; the noise spreads documents over
    thousands of scores, however alike their texts are.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest_run), bucket_counts(target, buckets, longest_run))
    scores = written(scored(docs, gains, longest_run, seed), "scores").withColumn("eligible", F.col("n_words") >= least_words)
    by_score = Window.orderBy(F.desc("score"))
    higher = scores.filter("eligible").groupBy("eligible", "score").agg(F.count("*").alias("equal")).select(
        "eligible", "score", (F.sum("equal").over(by_score) - F.col("equal")).alias("higher"),
        F.floor(F.sum("equal").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    place = F.row_number().over(Window.partitionBy("eligible", "score").orderBy("doc_id", "n_features", "weight"))
    rank = F.col("higher") + F.col("place")
    return scores.withColumn("place", place).join(higher, ["eligible", "score"], "left").select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))
