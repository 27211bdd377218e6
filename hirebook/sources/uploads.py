"""Taking in uploaded files: a stored name per file, and writing the bytes under it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirebook.functions.prefix import REQUESTS, sum_before

SUFFIXES = 10_000


def stored_names(uploads: DataFrame) -> DataFrame:
    """Split each name at its last dot and give it a numeric suffix from 0 to 9999.

    The suffix starts from a hash of the name and counts up through the copies of that
    name in upload order, so reruns agree and up to 10,000 uploads of one name get
    distinct stored names. Only ids and names are ranked, never file contents.
    """
    name = F.col("file_name")
    ext = F.regexp_extract(name, r"(\.[^.]*)\z", 1)
    stem = F.substring(name, F.lit(1), F.char_length(name) - F.char_length(ext))
    base = F.pmod(F.xxhash64(name), F.lit(SUFFIXES))
    sizes = uploads.select("upload_id", "file_name", F.octet_length("content").cast("long").alias("size"), F.lit(1).alias("one"))
    named = sum_before(sizes, "file_name", "upload_id", REQUESTS, "one", "copy") \
        .withColumn("ext", ext).withColumn("stem", stem) \
        .withColumn("suffix", F.pmod(base + F.col("copy"), F.lit(SUFFIXES)).cast("int"))
    return named.select("upload_id", "stem", "ext", "suffix",
                        F.concat(F.col("stem"), F.lit("_"), F.col("suffix").cast("string"), F.col("ext"))
                        .alias("saved_name"), "size")


def write_uploads(uploads: DataFrame, target: str) -> DataFrame:
    """Write every file's bytes under its stored name in ``target``; returns what was written.

    It is an error if two uploads would get one name. Executors write the files they hold
    under a name of their own and then rename them, so a retry after a lost executor finds
    either a whole file or none.
    """
    # A name is text from outside: it may not choose another folder.
    inside = F.regexp_replace("saved_name", r"[/\\\\]", "_")
    named = stored_names(uploads).select("upload_id", inside.alias("saved_name"))
    twice = named.groupBy("saved_name").count().filter("count > 1").first()
    if twice:
        raise FileExistsError(f"{twice['saved_name']}: {twice['count']} uploads would be stored under this name")
    files = uploads.select("upload_id", "content").join(named, "upload_id")
    # A path without a scheme belongs to the file system that Spark is configured for.
    spark = uploads.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    qualified = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()

    def write(batches):
        import pandas as pd
        from pyarrow import fs as pafs
        # Spark writes a local folder as file:/folder.
        local = qualified.removeprefix("file:") if qualified.startswith("file:/") and "://" not in qualified else qualified
        filesystem, root = pafs.FileSystem.from_uri(local) if "://" in local else (pafs.LocalFileSystem(), local)
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            for saved, content in zip(batch["saved_name"], batch["content"]):
                unfinished = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(unfinished) as out:
                    out.write(bytes(content))
                filesystem.move(unfinished, f"{root}/{saved}")
            yield pd.DataFrame({"upload_id": batch["upload_id"], "saved_name": batch["saved_name"],
                                "written": batch["content"].map(len).astype("int64")})

    return files.mapInPandas(write, "upload_id long, saved_name string, written long")
