"""Writers: JSON export, write-once tables and exactly-once micro-batch outputs.

Nothing here deletes data. A table is written to a fresh folder; a streaming micro-batch
is written to a new attempt folder under its batch id and counts once its ``_SUCCESS``
marker exists, so a batch replayed after a failure is skipped or written again beside
the failed attempt, never over it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirebook.session import checkpoint_root as output_root

# Line fields always present in the JSON export, and those dropped when NULL or empty.
ALWAYS = ["delivery_item_id", "order_id", "customer_id", "inventory_id", "returned_str", "rent_amount",
          "generated_amount", "current_amount"]
OPTIONAL_ARRAYS = ["before_images", "after_images"]
OPTIONAL_TEXT = ["condition_out", "condition_in", "status", "item_id"]
OPTIONAL_TIMES = ["placed_at", "returned_at", "declined_at"]

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC",
                "ignoreNullFields": "true"}


def export_results_json(lines: DataFrame) -> DataFrame:
    """One JSON object per line; the fields of ``ALWAYS`` are there even when null, empty optional ones are not."""
    always = [(F.coalesce(name, F.lit("")) if name == "returned_str" else F.col(name)).alias(name) for name in ALWAYS]
    optional = [F.when(F.size(name) > 0, F.col(name)).alias(name) for name in OPTIONAL_ARRAYS]
    optional += [F.when(F.col(name) != "", F.col(name)).alias(name) for name in OPTIONAL_TEXT]
    optional += [F.col(name).alias(name) for name in OPTIONAL_TIMES]
    first = F.to_json(F.struct(*always), {**JSON_OPTIONS, "ignoreNullFields": "false"})
    rest = F.to_json(F.struct(*optional), JSON_OPTIONS)
    joined = F.when(F.col("rest") == "{}", F.col("first")).otherwise(F.concat(F.expr("left(first, length(first) - 1)"), F.lit(","), F.expr("substring(rest, 2)")))
    return lines.select("delivery_item_id", first.alias("first"), rest.alias("rest")).select("delivery_item_id", joined.alias("json"))


def write_json_lines(exported: DataFrame, path: str) -> None:
    """Write the objects as JSON lines to a new folder (an existing folder is an error)."""
    exported.select("json").write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a next table as Parquet to a new folder (an existing folder is an error)."""
    df.write.mode("errorifexists").parquet(path)


def new_folder(spark: SparkSession, job: str) -> str:
    """A path for what one run of a job writes."""
    return f"{output_root(spark)}/hirebook/tables/{job}/{uuid.uuid4().hex}"


def store(spark: SparkSession, job: str, tables: dict[str, DataFrame]) -> str:
    """Write what a job produces, one Parquet table each, to a new folder; returns the folder."""
    folder = new_folder(spark, job)
    for name, table in tables.items():
        write_table(table, f"{folder}/{name}")
    return folder


class Output:
    """What one run of a job writes, in a new folder.

    Each table is read back once written: a job that derives several results from one costly
    table, such as decoded requests, writes it first and reads the file for all of them.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_folder(spark, job)

    def write(self, name: str, table: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        write_table(table, path)
        return self.spark.read.schema(table.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _committed_attempts(spark: SparkSession, batch_dir: str) -> list[str]:
    fs, jpath, jvm = _fs(spark, batch_dir)
    if not fs.exists(jpath):
        return []
    done = []
    for status in fs.listStatus(jpath):
        attempt = status.getPath()
        if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt, "_SUCCESS")):
            done.append(attempt.toString())
    return sorted(done)


def commit_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows once: skipped when an attempt for it already committed."""
    batch_dir = f"{base}/batch={batch_id:012d}"
    if _committed_attempts(df.sparkSession, batch_dir):
        return
    df.write.mode("errorifexists").parquet(f"{batch_dir}/attempt={uuid.uuid4().hex}")


def read_committed(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """All committed micro-batches under ``base`` (one attempt per batch), in one read."""
    fs, jpath, _ = _fs(spark, base)
    paths = []
    if fs.exists(jpath):
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name.startswith("batch="):
                attempts = _committed_attempts(spark, status.getPath().toString())
                if attempts:
                    paths.append(attempts[0])
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def latest_committed(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """The rows of the most recent committed micro-batch (for complete-mode outputs)."""
    fs, jpath, _ = _fs(spark, base)
    best = None
    if fs.exists(jpath):
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name.startswith("batch="):
                attempts = _committed_attempts(spark, status.getPath().toString())
                batch = int(name.split("=", 1)[1])
                if attempts and (best is None or batch > best[0]):
                    best = (batch, attempts[0])
    if best is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(best[1])
