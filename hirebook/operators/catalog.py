"""Catalogue listing and the attribute dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirebook.functions.validation import ATTRIBUTE_TYPES


def product_listing(products: DataFrame, vendors: DataFrame, base_url: str) -> DataFrame:
    """Products with units in stock from a known vendor, with a detail link.

    The vendor check is a semi join, so a vendor appearing twice cannot repeat a product.
    """
    listed = products.filter(F.col("units") > 0).join(
        vendors.select(F.col("id").alias("vendor_id")), "vendor_id", "left_semi")
    return listed.select(
        F.col("id").alias("pid"), "name", "category", "units", "tax", F.col("amount").alias("product_price"),
        "status", "discount", F.concat(F.lit(base_url), F.col("id")).alias("pdetail"))


def attributes_by_type(attributes: DataFrame, attribute_type: str) -> DataFrame:
    """Distinct dictionary entries of one of the four attribute types."""
    if attribute_type not in ATTRIBUTE_TYPES:
        raise ValueError(f"attribute type must be one of {ATTRIBUTE_TYPES}, not {attribute_type!r}")
    return attributes.filter(F.col("type") == attribute_type) \
        .select("attributes_id", "type", "name", "status", "created_at").distinct()


def attribute_name_variants(attributes: DataFrame) -> DataFrame:
    """Groups of entries whose names agree once outer white space and case are ignored."""
    norm = F.lower(F.regexp_replace(F.col("name"), r"^\s+|\s+$", ""))
    grouped = attributes.withColumn("norm", norm).groupBy("type", "norm").agg(
        F.count(F.lit(1)).alias("entries"), F.array_sort(F.collect_set("name")).alias("variants"))
    return grouped.filter(F.col("entries") >= 2)
