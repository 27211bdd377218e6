"""Write web pages to WARC archives compressed with a dictionary of their own, and read them.

Each archive is a Zstandard file: first a skippable frame that holds the dictionary, then
one frame for each record, so a record can be read without the others. The dictionary is
trained on the archive's own first records. A page whose payload another record already
holds becomes a revisit record, which names that record instead of repeating the payload.

Of equal payloads, the page with the smallest page_id keeps its payload; pages without an
id come last. Payloads below ``least`` bytes are always stored. Null html counts as empty.
Rows equal in every respect are written as they are. Archives are written to a new folder
under a temporary name and renamed when whole, so a repeated task replaces its own file.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from hirebook.llm.common import new_folder, text_or_empty, written

DICTIONARY_FRAME = 0x184D2A5D
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit when ``refers_to`` names another page."""
    block = HTTP if refers_to is not None else HTTP + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": (url or "about:blank").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes], dictionary_bytes: int = 32_768, sample_bytes: int = 2_000_000) -> bytes:
    """A compressed archive of ``records``, its dictionary in front."""
    sample, size = [], 0
    for r in records:
        sample.append(r[:65_536])
        size += len(sample[-1])
        if size >= sample_bytes:
            break
    try:
        dictionary = zstandard.train_dictionary(dictionary_bytes, sample, k=256, d=8)
    except zstandard.ZstdError:  # too few records to learn from: the archive goes without
        dictionary = None
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    data = dictionary.as_bytes() if dictionary else b""
    front = struct.pack("<II", DICTIONARY_FRAME, len(data)) + data
    return front + b"".join(compressor.compress(r) for r in records)


def read_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and payload of each record of an archive."""
    magic, size = struct.unpack_from("<II", data)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(data[8:8 + size]) if size else None
    unpack, rest = zstandard.ZstdDecompressor(dict_data=dictionary), memoryview(data)[8 + size:]
    while rest:
        frame = unpack.decompressobj()
        head, _, block = frame.decompress(rest).partition(b"\r\n\r\n")
        rest = rest[len(rest) - len(frame.unused_data):]
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def with_revisits(pages: DataFrame, least: int) -> DataFrame:
    """page_id, url, payload, its digest, and the page that holds the same payload already."""
    html = text_or_empty("html")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.cast("binary").alias("payload"),
                        F.sha2(html, 256).alias("digest"))
    large = rows.filter(F.octet_length("payload") >= least).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).filter("pages > 1")
    # Joined on the page as well, so the pages of a frequent payload spread over all tasks.
    later = written(large.join(first, "digest").filter(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select(
        F.coalesce("page_id", F.lit(-1)).alias("page_key"), F.col("page_id").isNull().alias("no_id"), "digest", "refers_to").distinct(), "revisits")
    return rows.withColumn("page_key", F.coalesce("page_id", F.lit(-1))).withColumn("no_id", F.col("page_id").isNull()).join(
        later, ["page_key", "no_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")


def write_archives(pages: DataFrame, folder: str, least: int = 100, archive_bytes: int = 32_000_000,
                   date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write the archives to ``folder``; returns their names and numbers of records."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        task, written_files, records, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            name = f"pages-{task:06d}-{written_files:06d}.warc.zst"
            unfinished = f"{root}/_{uuid.uuid4().hex}"
            with store.open_output_stream(unfinished, compression=None) as out:
                out.write(archive(records))
            store.move(unfinished, f"{root}/{name}")
            return pa.record_batch({"name": [name], "records": pa.array([len(records)], pa.int64())})

        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, payload, digest, refers_to = (column[i].as_py() for column in batch.columns)
                records.append(record(page_id, url, payload, digest, refers_to, date))
                size += len(records[-1])
                if size >= archive_bytes:
                    yield close()
                    written_files, records, size = written_files + 1, [], 0
        if records:
            yield close()

    return with_revisits(pages, least).mapInArrow(write, "name string, records long")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``; revisits have no payload of their own."""

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for data in (d.as_py() for batch in batches for d in batch.column("content")):
            rows, size = [], 0
            for head, payload in read_archive(data):
                digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                revisit = head["WARC-Type"] == "revisit"
                if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{head['WARC-Record-ID']}: the payload does not match its digest")
                rows.append((page(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"], page(head.get("WARC-Refers-To")),
                             int(head["X-Payload-Length"]), digest, None if revisit else payload))
                size += len(payload)
                if size > 4_000_000:
                    yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("content")
    return files.mapInArrow(read, RECORDS)


def archived(pages: DataFrame, least: int = 100) -> DataFrame:
    """Write all pages to archives in the shared folder and return what the archives hold."""
    folder = new_folder(pages.sparkSession, "warc")
    names = written(write_archives(pages, folder, least), "warc-names")
    if names.isEmpty():
        return pages.sparkSession.createDataFrame([], RECORDS)
    return read_archives(pages.sparkSession, folder)
