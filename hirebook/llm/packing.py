"""Pack documents into training sequences that all hold the same mixture of sources.

Each source is a queue of its documents' tokens. Deficit round-robin serves the queues: in
every round, one sequence long, a source gains credit for its target share of the tokens and
gives the next segment of its queue as soon as the credit covers it. Credit left over stays,
so a source that falls short in one sequence makes up for it in the next ones.

The credit after a round is a product, and what a queue has given is a place in that queue.
So the round in which a segment is served follows from its place alone, and no task has to
wait for the credit that an earlier one leaves: deficits carry over from sequence to sequence
and from partition to partition by arithmetic. Places come from sums for each task and
source, then for blocks of rounds.

Segments follow each other without gaps and are cut where a sequence ends, so only the last
sequence can be short. After every round each source is less than one segment short of its
credit.

A document is the tokens of its text and an end token. Null texts count as empty and have the
end token only. A null source is a source of its own. Repeated rows are packed one by one.
Further columns are left out. An empty table gives an empty result. Texts of any length are
cut into segments where they are encoded.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from hirebook.llm.byte_bpe import ByteEncoder
from hirebook.llm.common import in_portions, text_or_empty, written

ROUNDS_IN_BLOCK = 512
BLOCKS_IN_GROUP = 4096


def segments(docs: DataFrame, tokenizer_file: str, end_id: int, longest: int) -> DataFrame:
    """The documents' tokens in segments of at most ``longest``, each with its place in its source's queue.

    ``ids`` holds little-endian unsigned 32-bit numbers. ``place`` counts the source's tokens
    up to the segment's end within the same task.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, queued = ByteEncoder(spec.value), TaskContext.get().partitionId(), Counter()
        for rows in in_portions(batches, "text"):
            ids = [part for text in rows.column("text").to_pylist() for part in (encoder.encode(text), [end_id])]
            tokens = np.array([len(part) + 1 for part in ids[::2]])
            before = []
            for source, n in zip(rows.column("source").to_pylist(), tokens.tolist()):
                before.append(queued[source])
                queued[source] += n
            pieces = -(-tokens // longest)
            row = np.repeat(np.arange(rows.num_rows), pieces)
            start = longest * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
            length = np.minimum(longest, tokens[row] - start)
            ends = np.cumsum(length, dtype=np.int64) * 4
            data = np.concatenate(ids).astype("<u4")
            packed = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(data)])
            yield pa.record_batch([rows.column("doc_id").take(pa.array(row)), rows.column("source").take(pa.array(row)),
                                   *map(pa.array, (np.full(len(row), task), np.array(before)[row] + start + length, tokens[row], start, length)),
                                   packed.cast(pa.binary())],
                                  names=["doc_id", "source", "task", "place", "doc_tokens", "start", "length", "ids"])

    id_type, source_type = (docs.schema[c].dataType.simpleString() for c in ("doc_id", "source"))
    return docs.select("doc_id", "source", text_or_empty().alias("text")).mapInArrow(
        encode, f"doc_id {id_type}, source {source_type}, task long, place long, doc_tokens long, start long, length long, ids binary")


def sum_before(column: str, window: Window) -> Column:
    return F.sum(column).over(window) - F.col(column)


def served(queues: DataFrame, window: int, weights: DataFrame | None) -> DataFrame:
    """Add the round that serves each segment, and its block of rounds."""
    by_task = queues.groupBy("source", "task").agg(F.sum("length").alias("tokens"))
    places = by_task.select("source", "task", sum_before("tokens", Window.partitionBy("source").orderBy("task")).alias("earlier"))
    shares = by_task.groupBy("source").agg(F.sum("tokens").cast("double").alias("weight"))
    if weights is not None:
        given = weights.select(F.col("source").alias("given"), F.col("weight").cast("double").alias("wanted"))
        shares = shares.join(given, F.col("source").eqNullSafe(F.col("given")), "left") \
            .select("source", F.coalesce("wanted", F.lit(1.0)).alias("weight"))
    credit = shares.select(F.col("source").alias("owner"), (window * F.col("weight") / F.sum("weight").over(Window.partitionBy())).alias("credit"))
    # Written, so that its size is known where Spark chooses how to join it to the tokens.
    places = written(places.join(credit, F.col("source").eqNullSafe(F.col("owner"))).select(
        F.col("source").alias("owner"), F.col("task").alias("owner_task"), "earlier", "credit"), "queue-places")
    place = F.col("earlier") + F.col("place")
    return queues.join(places, F.col("source").eqNullSafe(F.col("owner")) & (F.col("task") == F.col("owner_task"))) \
        .withColumn("place", place).withColumn("round", F.ceil(F.col("place") / F.col("credit")) - 1) \
        .withColumn("block", F.floor(F.col("round") / ROUNDS_IN_BLOCK)).drop("owner", "owner_task", "task", "earlier", "credit")


def packed(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1, longest: int = 256,
           weights: DataFrame | None = None) -> DataFrame:
    """Pieces of documents and where they stand: doc_id, source, start, length, ids, doc_tokens, sequence_id, offset.

    ``weights`` (source, weight) sets the sources' shares of the tokens, 1 where a source has
    none; a source that runs dry leaves its share to the others. By default each source has
    its share of all tokens, so that all last to the end. ``longest`` (at most ``window``)
    bounds the segments, and so how far a source may be off its share.
    """
    queues = written(segments(docs, tokenizer_file, end_id, longest), "token-queues", compression="zstd")
    rounds = served(queues, window, weights)
    blocks = rounds.groupBy("block").agg(F.sum("length").alias("tokens")).withColumn("group", F.floor(F.col("block") / BLOCKS_IN_GROUP))
    groups = blocks.groupBy("group").agg(F.sum("tokens").alias("tokens"))
    groups = groups.select("group", sum_before("tokens", Window.orderBy("group")).alias("earlier_groups"))
    blocks = blocks.join(groups, "group").select("block", (
        F.col("earlier_groups") + sum_before("tokens", Window.partitionBy("group").orderBy("block"))).alias("earlier_blocks"))
    order = Window.partitionBy("block").orderBy("round", "source", "place")
    at = rounds.withColumn("in_block", sum_before("length", order)).join(blocks, "block") \
        .withColumn("at", F.col("earlier_blocks") + F.col("in_block"))
    first = F.least("length", window - F.col("at") % window)
    cut = at.withColumn("piece", F.explode(F.array(
        F.struct(F.lit(0).cast("long").alias("skip"), first.alias("length")), F.struct(first.alias("skip"), (F.col("length") - first).alias("length")))))
    skip, length = F.col("piece.skip"), F.col("piece.length")
    return cut.filter(length > 0).select(
        "doc_id", "source", (F.col("start") + skip).alias("start"), length.alias("length"),
        F.substring("ids", (4 * skip + 1).cast("int"), (4 * length).cast("int")).alias("ids"), "doc_tokens",
        F.floor((F.col("at") + skip) / window).alias("sequence_id"), ((F.col("at") + skip) % window).alias("offset"))


def digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
