"""Typed scans of the rental tables.

Every table is read with an explicit schema, so nothing is inferred from the data and
Parquet can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, B, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()
STRINGS = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STOCK_UNITS = _struct(
    ("item_id", S), ("item_code", S), ("sub_code", S), ("item_name", S), ("item_main_type", S),
    ("item_sub_type", S), ("brand", S), ("category", S), ("description", S), ("inventory_id", S),
    ("status", S), ("created_at", TS), ("item_seq", L),
)
ATTRIBUTE_DICT = _struct(("attributes_id", S), ("type", S), ("name", S), ("status", S), ("created_at", TS))
RENTAL_ORDERS = _struct(
    ("delivery_id", S), ("customer_id", S), ("inventory_id", S), ("contact_name", S),
    ("contact_number", S), ("shipping_address", S), ("status", S), ("advance_amount", L),
    ("generated_amount", L), ("current_amount", L), ("placed_at", TS), ("expiry_at", TS),
    ("declined_at", TS),
)
RENTAL_LINES = _struct(
    ("delivery_item_id", S), ("order_id", S), ("item_id", S), ("customer_id", S), ("inventory_id", S),
    ("rent_amount", L), ("generated_amount", L), ("current_amount", L), ("before_images", STRINGS),
    ("after_images", STRINGS), ("condition_out", S), ("condition_in", S), ("placed_at", TS),
    ("returned_at", TS), ("returned_str", S), ("declined_at", TS), ("status", S),
)
REQUEST_LOG = _struct(("request_seq", L), ("route", S), ("received_at", TS), ("body", S))
OTP_EVENTS = _struct(("event_id", L), ("kind", S), ("email", S), ("otp", S), ("ts", TS))
ACCOUNTS = _struct(
    ("id", S), ("firstname", S), ("lastname", S), ("email", S), ("phone", S), ("password_hash", S),
    ("verification", B),
)
CATALOG_PRODUCTS = _struct(
    ("id", S), ("vendor_id", S), ("name", S), ("category", S), ("units", D), ("tax", D), ("amount", D),
    ("discount", D), ("status", B),
)
MERCHANTS = _struct(("id", S), ("name", S), ("email", S), ("gst", S), ("created_at", TS))
API_REGISTRY = _struct(("api_type", S), ("query_text", S), ("order_by", STRINGS))
API_SPECS = _struct(("api", S), ("type", S), ("fields", S))
UPLOADS = _struct(("upload_id", L), ("received_at", TS), ("file_name", S), ("content", T.BinaryType()))

SCHEMAS: dict[str, T.StructType] = {
    "stock_units": STOCK_UNITS,
    "attribute_dict": ATTRIBUTE_DICT,
    "rental_orders": RENTAL_ORDERS,
    "rental_lines": RENTAL_LINES,
    "request_log": REQUEST_LOG,
    "otp_events": OTP_EVENTS,
    "accounts": ACCOUNTS,
    "catalog_products": CATALOG_PRODUCTS,
    "merchants": MERCHANTS,
    "api_registry": API_REGISTRY,
    "api_specs": API_SPECS,
    "uploads": UPLOADS,
}


def table_path(root: str, name: str) -> str:
    """Location of a table under a folder of tables (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def scan_table(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Typed read of one entity table; unknown names are an error."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def scan_jdbc(spark: SparkSession, name: str, url: str, *, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Typed read of an entity table from a database, split into parallel range reads.

    The columns are projected to the table's schema so downstream jobs see the same types
    as with Parquet.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    schema = SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy, typed access to the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return scan_table(self.spark, name, self.root)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)
