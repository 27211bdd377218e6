"""Metadata-described column updates from the request log.

A ``genericStatusUpdate`` request names an update ``code``; the first ``update`` spec of
that code (in stored order) says which table and column to set and which column to match
``idvalue`` against. Per (table, column, id value) the latest ``request_seq`` wins, as if
the requests ran in order. Changes are reduced to one row per key (partial aggregation)
before anything joins the target tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirebook.plans.registry import parse_api_specs
from hirebook.sources.requests import decode_requests


UPDATE_SPEC_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("parsed", T.BooleanType()),
    T.StructField("target_table", T.StringType()), T.StructField("target_column", T.StringType()),
    T.StructField("match_column", T.StringType())])


# What the update specs may set: (table, column, column that the id value is matched on).
Targets = list[tuple[str, str, str]]


def update_specs(specs: DataFrame) -> DataFrame:
    """The update spec in force per code (its first stored row), parsed or not.

    Specs are a small metadata table: they are read once and joined as a literal table,
    which also lets a stream of requests join them.
    """
    rows = parse_api_specs(specs).filter((F.col("type") == "update") & (F.col("pos") == 1)).select(
        F.col("api").alias("code"), "parsed", "target_table", "target_column", "match_column").collect()
    return specs.sparkSession.createDataFrame([tuple(r) for r in rows], UPDATE_SPEC_SCHEMA)


def judged_updates(log: DataFrame, specs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Every request with its target, or the reason it is rejected."""
    requests = decode_requests(log, "genericStatusUpdate")
    joined = requests.join(update_specs(specs), "code", "left")
    known = F.lit(False)
    for name, df in tables.items():
        known = known | ((F.col("target_table") == name) & F.col("target_column").isin(df.columns)
                         & F.col("match_column").isin(df.columns))
    reason = (F.when(~F.col("decoded"), F.lit("decode"))
              .when(F.col("parsed").isNull(), F.lit("unknown_code"))
              .when(~F.col("parsed"), F.lit("bad_spec"))
              .when(~known, F.lit("unknown_target")))
    return joined.select("request_seq", "received_at", "code", "target_table", "target_column",
                         "match_column", F.col("idvalue").alias("id_value"),
                         F.col("status").alias("new_value"), reason.alias("reason"))


def latest_changes(judged: DataFrame) -> DataFrame:
    """One row per (table, column, id value): the value of the latest request."""
    accepted = judged.filter(F.col("reason").isNull())
    return accepted.groupBy("target_table", "target_column", "match_column", "id_value").agg(
        F.max_by(F.struct("new_value", "request_seq"), F.col("request_seq")).alias("last")) \
        .select("target_table", "target_column", "match_column", "id_value",
                F.col("last.new_value").alias("new_value"), F.col("last.request_seq").alias("request_seq"))


def update_targets(specs: DataFrame) -> Targets:
    """Distinct (table, column, match column) the update specs name (metadata only)."""
    rows = update_specs(specs).filter("parsed").select(
        "target_table", "target_column", "match_column").distinct().collect()
    return sorted({(r.target_table, r.target_column, r.match_column) for r in rows})


def count_matches(changes: DataFrame, specs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Final changes with the number of target rows holding each id value."""
    counted = []
    for table, match in sorted({(t, m) for t, _, m in update_targets(specs) if t in tables}):
        counts = tables[table].groupBy(F.col(match).alias("id_value")).agg(F.count(F.lit(1)).alias("rows_matched"))
        part = changes.filter((F.col("target_table") == table) & (F.col("match_column") == match))
        counted.append(part.join(counts, "id_value", "left"))
    if not counted:
        return changes.select("target_table", "target_column", "id_value", "new_value", "request_seq",
                              F.lit(0).cast("long").alias("rows_matched")).limit(0)
    result = counted[0]
    for part in counted[1:]:
        result = result.unionByName(part)
    return result.select("target_table", "target_column", "id_value", "new_value", "request_seq",
                         F.coalesce("rows_matched", F.lit(0)).cast("long").alias("rows_matched"))


def apply_status_updates(log: DataFrame, specs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Final value per (table, column, id value) and how many rows hold that id."""
    return count_matches(latest_changes(judged_updates(log, specs, tables)), specs, tables)


def next_table(table_name: str, table: DataFrame, changes: DataFrame,
               targets: Targets) -> DataFrame:
    """A target table with its latest changes applied.

    Each match column brings its latest change of every column to the rows; of these the
    one with the greatest ``request_seq`` stays, whatever column it matched on.
    """
    mine = [(c, m) for t, c, m in targets if t == table_name and c in table.columns and m in table.columns]
    result, found = table, {}
    for match in sorted({m for _, m in mine}):
        keyed = changes.filter((F.col("target_table") == table_name) & (F.col("match_column") == match))
        columns = sorted({c for c, m in mine if m == match})
        per_id = keyed.groupBy(F.col("id_value").alias(f"_{match}")).agg(*[
            F.max(F.when(F.col("target_column") == c, F.struct("request_seq", "new_value"))).alias(f"_{match}_{c}")
            for c in columns])
        result = result.join(per_id, F.col(match) == F.col(f"_{match}"), "left")
        for c in columns:
            found.setdefault(c, [F.lit(None).cast(per_id.schema[f"_{match}_{c}"].dataType)]).append(F.col(f"_{match}_{c}"))
    last = {c: F.greatest(*changed) for c, changed in found.items()}
    return result.select(*[
        (F.when(last[c].isNotNull(), last[c]["new_value"].cast(table.schema[c].dataType)).otherwise(F.col(c)) if c in last
         else F.col(c)).alias(c) for c in table.columns])


@dataclass
class UpdatedTables:
    changes: DataFrame
    rejects: DataFrame
    tables: dict[str, DataFrame]


def update_tables(judged: DataFrame, specs: DataFrame, tables: dict[str, DataFrame]) -> UpdatedTables:
    """Final changes, rejects and next tables of judged updates."""
    changes = latest_changes(judged)
    targets = update_targets(specs)
    next_tables = {name: next_table(name, df, changes, targets) for name, df in tables.items()}
    rejects = judged.filter(F.col("reason").isNotNull()).select("request_seq", "received_at", "code", "reason")
    return UpdatedTables(count_matches(changes, specs, tables), rejects, next_tables)
