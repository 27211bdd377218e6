"""Judging code attempts continuously, with recent codes in Spark's state store.

A code lives for five minutes, so an attempt depends only on codes issued in its own stretch
of five minutes and the one before. State is kept for each email and stretch: an issue goes to
its own stretch and the next. It holds minutes of one email's events, however busy the email
is, and leaves the store once no row for that stretch can still arrive.

An attempt is judged as soon as it arrives, and again when its stretch gets another row; the
latest verdict counts. Rows may arrive up to three days after their event time; later ones
are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirebook.operators.accounts import CODE_TTL_US
from hirebook.sources.sinks import commit_batch, read_committed
from hirebook.streaming.common import read_stream, run_to_end, stream_dir

# An hour more than the promised three days, so that a row at the limit is still judged.
LATENESS = "73 hours"


def judged(stretches: DataFrame) -> DataFrame:
    """Verdicts of the attempts among each stretch's events: the latest live code decides.

    ``revision`` grows with the events known when an attempt was judged.
    """
    split = stretches.select("email", F.size("events").cast("long").alias("revision"),
                             F.filter("events", lambda e: e["issue"]).alias("codes"),
                             F.filter("events", lambda e: ~e["issue"]).alias("attempts"))

    def with_code(attempt):
        live = F.filter("codes", lambda c: (c["us"] <= attempt["us"]) & (attempt["us"] - c["us"] < CODE_TTL_US))
        return F.struct(attempt["event_id"].alias("event_id"), attempt["otp"].alias("otp"), F.array_max(live).alias("code"))

    attempts = split.select("email", "revision", F.explode(F.transform("attempts", with_code)).alias("attempt"))
    success = (F.col("attempt.otp") != "") & (F.col("attempt.otp") == F.col("attempt.code.otp"))
    return attempts.select("attempt.event_id", "email", F.coalesce(success, F.lit(False)).alias("success"),
                           F.col("attempt.code.event_id").alias("issue_event_id"), "revision")


def stream_otp(spark: SparkSession, events_path: str, state_dir: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """One verdict for each attempt, equal to the batch judgement of the same events."""
    base = stream_dir(spark, "otp_judgements", events_path, state_dir)
    us = F.unix_micros("ts")
    issue = F.col("kind") == "issue"
    own = F.floor(us / CODE_TTL_US)
    events = read_stream(spark, "otp_events", events_path, max_files_per_trigger).select(
        "email", F.struct(us.alias("us"), "event_id", "otp", issue.alias("issue")).alias("event"),
        F.explode(F.when(issue, F.array(own, own + 1)).otherwise(F.array(own))).alias("stretch"))
    stretches = events.withColumn("ends", F.timestamp_micros((F.col("stretch") + 1) * CODE_TTL_US)).withWatermark("ends", LATENESS) \
        .groupBy("email", "stretch", "ends").agg(F.collect_list("event").alias("events"))
    verdicts = judged(stretches)
    query = (verdicts.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).foreachBatch(lambda batch, batch_id: commit_batch(batch, f"{base}/judgements", batch_id)).start())
    run_to_end(query)
    latest = read_committed(spark, f"{base}/judgements", verdicts.schema).groupBy("event_id", "email").agg(
        F.max_by(F.struct("success", "issue_event_id"), "revision").alias("last"))
    return latest.select("event_id", "email", "last.success", "last.issue_event_id")
