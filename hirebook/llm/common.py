"""Helpers shared by the text operators: written intermediate tables and column basics."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hirebook.session import checkpoint_root

# Characters that separate words and that comparisons of texts ignore.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder in the folder that driver and executors share."""
    return os.path.join(checkpoint_root(spark), "hirebook-llm", f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The table cuts the lineage: a lost executor costs a reread, not a recomputation, and
    row numbers assigned before the write stay as they are.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def row_number_id() -> Column:
    """A number for each row, unique in the table; fixed once the table is written."""
    return F.monotonically_increasing_id()


def in_portions(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces whose values of ``column`` hold about ``size`` bytes, or one longer value.

    What a task makes of its rows then stays small however many long texts a batch holds.
    """
    for batch in batches:
        lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        portion = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                yield batch.slice(start, end - start)
