"""Jobs write what they produce: uploaded files, and the next tables of streams."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from hirebook import jobs
from hirebook.sources import requests, sinks, uploads
from hirebook.sources.tables import scan_table


@pytest.fixture(autouse=True)
def own_output_folder(monkeypatch, scratch):
    """Each test sees only what its own job writes."""
    monkeypatch.setattr(sinks, "output_root", lambda spark: scratch)


def _written(spark, job: str) -> str:
    (folder,) = glob.glob(f"{sinks.output_root(spark)}/hirebook/tables/{job}/*")
    return folder


def test_uploads_are_written_under_their_stored_names(spark, sf0001):
    names = {r["upload_id"]: r["saved_name"] for r in jobs.ingest_uploads(spark, sf0001).collect()}
    folder = _written(spark, "ingest_uploads")
    sent = scan_table(spark, "uploads", sf0001).collect()
    assert sent and len(os.listdir(folder)) == len(sent)
    for r in sent:
        with open(os.path.join(folder, names[r["upload_id"]].replace("/", "_").replace("\\", "_")), "rb") as f:
            assert f.read() == bytes(r["content"])


def test_uploads_that_would_share_a_name_are_refused(spark, scratch):
    uploads_of_one_name = spark.range(10_001).selectExpr("id as upload_id", "'a.txt' as file_name", "cast('x' as binary) as content")
    with pytest.raises(FileExistsError):
        uploads.write_uploads(uploads_of_one_name, scratch)
    assert os.listdir(scratch) == []


def test_orders_are_written_with_the_stock_they_rent(spark, sf0001):
    placed = jobs.add_orders(spark, sf0001)
    folder = _written(spark, "add_orders")
    accepted = placed.filter("accepted")
    read = lambda name: spark.read.parquet(f"{folder}/{name}")
    assert read("rental_orders_added").count() == accepted.count()
    assert read("rental_lines_added").count() == accepted.agg({"line_count": "sum"}).first()[0]
    assert read("rejects").count() == placed.count() - accepted.count()
    named = read("rental_lines_added").select("item_id").distinct()
    rented = read("stock_units").join(named, "item_id", "left_semi")
    assert rented.count() > 0 and rented.filter("category != 'RENTED'").count() == 0


def test_no_password_is_written(spark, sf0001):
    """The passwords are those of the test tables' invented sign-ups."""
    jobs.ingest_requests(spark, sf0001)
    folder = _written(spark, "ingest_requests")
    log = scan_table(spark, "request_log", sf0001)
    sent = [r[0] for r in log.selectExpr("get_json_object(body, '$.password')").distinct().collect() if r[0]]
    assert sent and "password" not in spark.read.parquet(f"{folder}/register").columns
    bodies = "\n".join(r.body or "" for r in spark.read.parquet(f"{folder}/requests").select("body").collect())
    assert not [password for password in sent if json.dumps(password) in bodies]


@pytest.mark.parametrize("body", ['{"password": "made\\"up", "email": "e"}', '{"email": "e", "password":"madeup', '{"password": 123456}'])
def test_passwords_are_blanked_in_whole_and_broken_bodies(spark, body):
    (row,) = spark.createDataFrame([(body,)], "body string").select(requests.without_password(F.col("body")).alias("body")).collect()
    assert "made" not in row.body and "123" not in row.body and '"password"' in row.body


def test_status_stream_writes_its_next_tables(spark, sf0001):
    jobs.stream_status_updates(spark, sf0001)
    folder = _written(spark, "stream_status_updates")
    for name in ("stock_units", "rental_orders", "rental_lines"):
        assert spark.read.parquet(f"{folder}/{name}").count() == scan_table(spark, name, sf0001).count()
