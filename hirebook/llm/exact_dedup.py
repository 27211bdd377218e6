"""Exact de-duplication of whole texts through counting quotient filters.

Two texts are equal when they are identical after deleting white space. Each task builds a
counting quotient filter over the 64-bit fingerprints it reads: the upper bits (quotient)
choose a block, the lower bits (remainder) are kept sorted in it, each with a count. So
filters merge without loss by merging the sorted remainders of a block. Fingerprints
counted once are proven unique; the rows of all others go on to verification, where the
length and the SHA-256 of all bytes of the text must agree.

A text held by a third of all rows is a single counted remainder in each task's filter,
and the verification groups are summed in each task before they move.

A null text counts as empty; null ids come after all others. Of rows equal in every
respect, one stays. Extra columns are ignored by :func:`copy_groups` and passed through by
:func:`drop_copies`. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from hirebook.llm.common import WHITE_SPACE, row_number_id, text_or_empty, written

REMAINDER_BITS = 52


def merge_counts(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort fingerprints and add the counts of equal ones."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]]) if len(order) else order
    return fingerprints[first], np.add.reduceat(counts, first) if len(first) else counts


def build_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's counting quotient filter, one row for each occupied block."""
    kept, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        new = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        kept, counts = merge_counts(np.concatenate([kept, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
    quotients = (kept >> np.uint64(REMAINDER_BITS)).astype(np.int32)
    starts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]]) if len(kept) else np.empty(0, np.int64)
    offsets = pa.array(np.r_[starts, len(kept)].astype(np.int32))
    remainders = (kept & np.uint64((1 << REMAINDER_BITS) - 1)).astype(np.int64)
    yield pa.record_batch({"quotient": pa.array(quotients[starts]),
                           "remainders": pa.ListArray.from_arrays(offsets, pa.array(remainders)),
                           "counts": pa.ListArray.from_arrays(offsets, pa.array(counts))})


def merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge blocks that arrive sorted by quotient; return the fingerprints counted more than once."""
    kept, counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def repeated(these: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"fingerprint": pa.array(kept[these & (counts > 1)].view(np.int64))})

    for batch in batches:
        if not batch.num_rows:
            continue
        quotient = batch.column("quotient").to_numpy().astype(np.uint64)
        lengths = np.diff(batch.column("remainders").offsets.to_numpy())
        new = np.repeat(quotient << np.uint64(REMAINDER_BITS), lengths) | batch.column("remainders").flatten().to_numpy().view(np.uint64)
        kept, counts = merge_counts(np.concatenate([kept, new]), np.concatenate([counts, batch.column("counts").flatten().to_numpy()]))
        done = (kept >> np.uint64(REMAINDER_BITS)) < quotient[-1]
        yield repeated(done)
        kept, counts = kept[~done], counts[~done]
    yield repeated(np.ones(len(kept), bool))


def repeated_fingerprints(marks: DataFrame) -> DataFrame:
    """Fingerprints that occur in more than one row of ``marks``."""
    blocks = marks.select("fingerprint").mapInArrow(
        build_filter, "quotient int, remainders array<long>, counts array<long>")
    return blocks.repartition("quotient").sortWithinPartitions("quotient").mapInArrow(merge_filters, "fingerprint long")


def normalised(text: Column) -> Column:
    return F.translate(text, WHITE_SPACE, "")


def fingerprinted(docs: DataFrame) -> DataFrame:
    """A narrow row for each row of ``docs``, which holds ``_number``, doc_id and text."""
    plain = normalised(text_or_empty())
    return docs.select("_number", "doc_id", F.length(text_or_empty()).alias("length"),
                       F.xxhash64(plain).alias("fingerprint"), F.unhex(F.sha2(plain, 256)).alias("digest"),
                       F.octet_length(plain).alias("bytes"))


def judged(marks: DataFrame) -> DataFrame:
    """``marks`` with the row that stays for each text (``best``) and the number of its copies."""
    same = ["fingerprint", "digest", "bytes"]
    # Spread by row first: the rows of one text then meet only as the tasks' partial sums.
    suspects = marks.join(repeated_fingerprints(marks), "fingerprint").repartition("_number")
    groups = suspects.groupBy(*same).agg(
        F.min(F.struct((-F.col("length")).alias("length"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "_number")).alias("best"),
        F.count("*").alias("copies"))
    return marks.join(groups, same, "left")


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row for each document: which of its copies stays, and whether it is this one.

    The row with the longest original text stays, then the one with the smallest doc_id.
    """
    marks = written(fingerprinted(docs.select(row_number_id().alias("_number"), "doc_id", "text")), "text-marks")
    alone = F.col("best").isNull()
    return judged(marks).select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("best._number") == F.col("_number"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    rows = written(docs.select(F.struct("*").alias("_row"), row_number_id().alias("_number")), "numbered-texts")
    marks = written(fingerprinted(rows.select("_number", "_row.doc_id", "_row.text")), "text-marks")
    dropped = judged(marks).filter(F.col("best._number") != F.col("_number")).select("_number")
    return rows.join(dropped, "_number", "left_anti").select("_row.*")
