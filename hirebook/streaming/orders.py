"""Placing orders and keeping per-customer totals as order requests stream in."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirebook.plans import orders
from hirebook.sources.sinks import commit_batch, latest_committed, read_committed
from hirebook.sources.tables import RENTAL_LINES, RENTAL_ORDERS
from hirebook.streaming.common import read_stream, run_to_end, stream_dir

OUTCOMES = T.StructType([
    T.StructField("request_seq", T.LongType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()), T.StructField("delivery_id", T.StringType()),
    T.StructField("customer_id", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("line_count", T.LongType()), T.StructField("generated_total", T.LongType()),
    T.StructField("current_total", T.LongType()), T.StructField("placed_at", T.TimestampType())])


REJECTS = T.StructType([
    T.StructField("request_seq", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("reason", T.StringType()), T.StructField("body", T.StringType())])


@dataclass
class StreamedOrders:
    outcomes: DataFrame
    headers: DataFrame
    lines: DataFrame
    rejects: DataFrame


def _place_batch(base: str):
    def place(batch: DataFrame, batch_id: int) -> None:
        judged = orders.judged_orders(batch).persist()  # decoded once for all that the batch commits
        commit_batch(orders.add_orders(judged), f"{base}/outcomes", batch_id)
        headers = orders.new_headers(judged)
        commit_batch(headers.select(*[F.col(f.name).cast(f.dataType) for f in RENTAL_ORDERS.fields]), f"{base}/headers", batch_id)
        lines = orders.new_lines(judged).withColumn("declined_at", F.lit(None).cast("timestamp"))
        commit_batch(lines.select(*[F.col(f.name).cast(f.dataType) for f in RENTAL_LINES.fields]), f"{base}/lines", batch_id)
        rejects = judged.filter("not accepted").join(batch.select("request_seq", "body"), "request_seq")
        commit_batch(rejects.select("request_seq", "received_at", "reason", "body"), f"{base}/rejects", batch_id)
        judged.unpersist()
    return place


def stream_orders(spark: SparkSession, log_path: str, state_dir: str | None = None,
                  max_files_per_trigger: int | None = None) -> StreamedOrders:
    """Judge, price and append order requests as they arrive (priced at their own arrival).

    Each micro-batch's outcomes, headers, lines and rejects are committed once under the
    batch id, so a restart from the checkpoint neither loses nor repeats a request.
    """
    base = stream_dir(spark, "orders", log_path, state_dir)
    source = read_stream(spark, "request_log", log_path, max_files_per_trigger) \
        .filter(F.col("route") == "addOrder")
    query = (source.writeStream.foreachBatch(_place_batch(base))
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    run_to_end(query)
    return StreamedOrders(
        read_committed(spark, f"{base}/outcomes", OUTCOMES),
        read_committed(spark, f"{base}/headers", RENTAL_ORDERS),
        read_committed(spark, f"{base}/lines", RENTAL_LINES),
        read_committed(spark, f"{base}/rejects", REJECTS))


def rented_units(placed: StreamedOrders, stock: DataFrame) -> DataFrame:
    """The next stock table: every unit on a committed line is RENTED.

    Marks come from the committed lines, each there once, so micro-batches merge exactly
    once and a restart changes nothing.
    """
    return orders.mark_rented(stock, placed.lines.select("item_id")).drop("changed")


ACCRUALS = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("orders", T.LongType()),
    T.StructField("lines", T.LongType()), T.StructField("generated_total", T.LongType()),
    T.StructField("current_total", T.LongType())])


def stream_accruals(spark: SparkSession, log_path: str, state_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-customer totals of accepted orders, kept in Spark's state store.

    Each micro-batch's complete result is committed under its batch id; the latest
    committed result is the current state.
    """
    base = stream_dir(spark, "accruals", log_path, state_dir)
    source = read_stream(spark, "request_log", log_path, max_files_per_trigger) \
        .filter(F.col("route") == "addOrder")
    totals = orders.add_orders(orders.judged_orders(source)).filter("accepted").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("line_count").alias("lines"),
        F.sum("generated_total").alias("generated_total"), F.sum("current_total").alias("current_total"))
    query = (totals.writeStream.outputMode("complete")
             .foreachBatch(lambda df, batch_id: commit_batch(df, f"{base}/totals", batch_id))
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    run_to_end(query)
    return latest_committed(spark, f"{base}/totals", ACCRUALS)
