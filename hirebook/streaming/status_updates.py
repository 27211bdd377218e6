"""Applying status updates continuously: the latest change per key lives in Spark's state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirebook.plans import status_updates
from hirebook.sources.sinks import commit_batch, latest_committed
from hirebook.streaming.common import read_stream, run_to_end, stream_dir

CHANGES = T.StructType([
    T.StructField("target_table", T.StringType()), T.StructField("target_column", T.StringType()),
    T.StructField("match_column", T.StringType()), T.StructField("id_value", T.StringType()),
    T.StructField("new_value", T.StringType()), T.StructField("request_seq", T.LongType())])


@dataclass
class StreamedUpdates:
    changes: DataFrame
    tables: dict[str, DataFrame]


def stream_status_updates(spark: SparkSession, log_path: str, specs: DataFrame, tables: dict[str, DataFrame],
                          state_dir: str | None = None, max_files_per_trigger: int | None = None) -> StreamedUpdates:
    """Keep the latest change per (table, column, id value) across micro-batches.

    The latest change is a streaming aggregation (``max_by`` on ``request_seq``), so a late
    row only wins when its sequence is greater. Each batch commits the complete state; the
    result counts matching rows and the next tables apply the final changes.
    """
    base = stream_dir(spark, "status_updates", log_path, state_dir)
    source = read_stream(spark, "request_log", log_path, max_files_per_trigger)
    judged = status_updates.judged_updates(source, specs, tables)
    latest = status_updates.latest_changes(judged)
    query = (latest.writeStream.outputMode("complete")
             .foreachBatch(lambda df, batch_id: commit_batch(df, f"{base}/changes", batch_id))
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    run_to_end(query)
    changes = latest_committed(spark, f"{base}/changes", CHANGES)
    counted = status_updates.count_matches(changes, specs, tables)
    targets = status_updates.update_targets(specs)
    next_tables = {name: status_updates.next_table(name, df, changes, targets) for name, df in tables.items()}
    return StreamedUpdates(counted, next_tables)
