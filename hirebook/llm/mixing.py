"""Mix documents so that each source supplies its share of the words.

Documents may belong to several sources. They are summed by membership pattern (the set
of sources a document belongs to), and a min-cost flow routes the words of each pattern to
the sources' quotas. Taking a pattern again costs more each time, so repetition spreads
evenly instead of wearing out a few documents. Within a pattern, documents are taken in a
seeded random order until the pattern's words are reached; one that is longer than the words
still missing is passed over.

Only sums by pattern reach Spark's driver; documents never do. The order is cut by radix
selection on the priority's digits, so no window ever sorts a large source.

Null texts have size 0; documents without sources form a pattern of their own that no
quota draws on. Rows that are equal in every respect have the same priority and are taken
alike. An empty table gives an empty result.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hirebook.llm.common import written

WORD = r"[^\x20\x09-\x0D]+"
PRIORITY_BITS, DIGIT_BITS = 60, 10
SPANS = "array<struct<start: long, end: long, most: long>>"


@dataclass
class Cut:
    """How often to take the documents of one pattern.

    Every document is taken ``epochs`` times, and once more if one of ``spans`` holds it: a
    span (start, end, most) has the priorities from start to before end and sizes up to most.
    """

    epochs: int = 0
    spans: list[tuple[int, int, int]] = field(default_factory=list)


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: dict, weights: dict, most: int) -> dict:
    """Share the sum of ``sizes`` by weight; what exceeds ``most`` times a size is shared anew."""
    targets, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        total = sum(weights[s] for s in free)
        over = {s for s in free if left * weights[s] / total > most * sizes[s]}
        if not over:
            return targets | {s: left * weights[s] / total for s in free}
        targets |= {s: float(most * sizes[s]) for s in over}
        left -= sum(most * sizes[s] for s in over)
        free -= over
    return targets


def route(patterns: dict[str, int], quotas: dict, most: int) -> dict[str, int]:
    """Words to take from each pattern: a min-cost flow from patterns to source quotas.

    ``patterns`` maps a pattern (JSON list of sources) to its words. The n-th repetition of
    a pattern costs n per word. Successive shortest paths find the cheapest routing.
    """
    start, end = ("start",), ("end",)
    arcs: dict[tuple, dict[tuple, dict[int, int]]] = defaultdict(lambda: defaultdict(dict))

    def arc(a: tuple, b: tuple, room: int, cost: int) -> None:
        arcs[a][b][cost] = arcs[a][b].get(cost, 0) + room
        arcs[b][a].setdefault(-cost, 0)

    for pattern, size in patterns.items():
        for repetition in range(most):
            arc(start, ("pattern", pattern), size, repetition)
        for source in json.loads(pattern):
            arc(("pattern", pattern), ("source", source), most * size, 0)
    for source, quota in quotas.items():
        arc(("source", source), end, round(quota), 0)

    while True:
        cost, came, queue = {start: 0}, {}, deque([start])
        while queue:
            a = queue.popleft()
            for b, by_cost in arcs[a].items():
                for c, room in by_cost.items():
                    if room > 0 and cost[a] + c < cost.get(b, float("inf")):
                        cost[b], came[b] = cost[a] + c, (a, c)
                        queue.append(b)
        if end not in came:
            break
        path, at = [], end
        while at != start:
            a, c = came[at]
            path.append((a, at, c))
            at = a
        room = min(arcs[a][b][c] for a, b, c in path)
        for a, b, c in path:
            arcs[a][b][c] -= room
            arcs[b][a][-c] = arcs[b][a].get(-c, 0) + room
    return {p: most * size - sum(arcs[start][("pattern", p)].values()) for p, size in patterns.items()}


def sized(docs: DataFrame, members: Column, size: Column, seed: int) -> DataFrame:
    """Each row of ``docs`` (as ``_row``) with its pattern, size and place in the seeded order."""
    priority = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - PRIORITY_BITS)
    return docs.select(F.struct("*").alias("_row"), F.to_json(F.array_sort(F.array_distinct(members))).alias("_pattern"),
                       size.alias("_size"), priority.alias("_priority"))


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of one row for each pattern; the driver made it, so it is small enough to broadcast."""
    return F.broadcast(spark.createDataFrame(rows, schema))


def cut_order(rows: DataFrame, wanted: dict[str, int], sizes: dict[str, int]) -> dict[str, Cut]:
    """Which documents of each pattern's seeded order to take so that their words come nearest to ``wanted``.

    A document longer than the words still missing is set aside, and the shorter ones after
    it are taken in its place, until none fits. Each turn of the outer loop goes on to the
    next document to set aside. It sums the words by the next digit of the priority inside
    the cell that holds that document, until the cell holds one priority.
    """
    spark = rows.sparkSession
    cuts = {p: Cut(wanted[p] // size if size else 0) for p, size in sizes.items()}
    left = {p: wanted[p] - cuts[p].epochs * size for p, size in sizes.items()}
    starts = {p: 0 for p in sizes if left[p] > 0}
    while starts:
        most, ends = {p: left[p] for p in starts}, {p: 1 << PRIORITY_BITS for p in starts}
        cells, aside = {p: 0 for p in starts}, {}
        for shift in range(PRIORITY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
            if not cells:
                break
            table = _table(spark, [(p, cell, starts[p], most[p]) for p, cell in cells.items()],
                           "_pattern string, _cell long, _start long, _most long")
            held = rows.join(table, "_pattern").filter(
                (F.shiftright("_priority", shift + DIGIT_BITS) == F.col("_cell"))
                & (F.col("_priority") >= F.col("_start")) & (F.col("_size") <= F.col("_most")))
            sums, cells = defaultdict(list), {}
            for r in held.groupBy("_pattern", F.shiftright("_priority", shift).alias("cell")).agg(
                    F.sum("_size").alias("size"), F.min("_priority").alias("low"), F.max("_priority").alias("high")).collect():
                sums[r["_pattern"]].append(r)
            for pattern, found in sums.items():
                for r in sorted(found, key=lambda r: r["cell"]):
                    if r["size"] > left[pattern]:
                        ends[pattern] = r["low"]
                        if r["low"] < r["high"]:
                            cells[pattern] = r["cell"]
                        else:
                            aside[pattern] = r["low"]
                        break
                    left[pattern] -= r["size"]
        for pattern, start in starts.items():
            cuts[pattern].spans.append((start, ends[pattern], most[pattern]))
        starts = {p: at + 1 for p, at in aside.items() if left[p] > 0}
    # No document fits the words still missing: add a longer one where that comes nearer.
    missing = [(p, cuts[p].spans, words) for p, words in left.items() if words > 0]
    if missing:
        longer = rows.join(_table(spark, missing, f"_pattern string, _spans {SPANS}, _missing long"), "_pattern").filter(
            ~in_spans() & (F.col("_size") > 0) & (F.col("_size") < 2 * F.col("_missing")))
        alike = longer.groupBy("_pattern", "_priority", "_missing").agg(F.sum("_size").alias("size"))
        gap = F.abs(F.col("size") - F.col("_missing"))
        for r in alike.filter(gap < F.col("_missing")).groupBy("_pattern").agg(F.min(F.struct(gap, "_priority")).alias("best")).collect():
            at = r["best"]["_priority"]
            cuts[r["_pattern"]].spans.append((at, at + 1, sizes[r["_pattern"]]))
    return cuts


def in_spans() -> Column:
    """Whether a document is in one of its pattern's ``_spans``."""
    return F.exists("_spans", lambda s: (F.col("_priority") >= s["start"]) & (F.col("_priority") < s["end"]) & (F.col("_size") <= s["most"]))


def copies(rows: DataFrame, cuts: dict[str, Cut]) -> DataFrame:
    """``rows`` of :func:`sized` with ``_copies``: how often the mix takes each."""
    if not cuts:
        return rows.withColumn("_copies", F.lit(0))
    table = _table(rows.sparkSession, [(p, c.epochs, c.spans) for p, c in cuts.items()], f"_pattern string, _epochs int, _spans {SPANS}")
    return rows.join(table, "_pattern").withColumn("_copies", F.col("_epochs") + in_spans().cast("int")).drop("_epochs", "_spans")


def plan_mix(rows: DataFrame, weights, most: int) -> tuple[dict[str, Cut], dict, dict]:
    """Cuts by pattern, and sizes and targets by source, for rows of :func:`sized`.

    ``weights`` gives the weight of each source from the sorted list of sources.
    """
    patterns = {r["_pattern"]: r["size"] for r in rows.groupBy("_pattern").agg(F.sum("_size").alias("size")).collect()}
    sizes: dict = defaultdict(int)
    for pattern, size in patterns.items():
        for source in json.loads(pattern):
            sizes[source] += size
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = share_out(dict(sizes), dict(zip(sources, weights(sources))), most)
    return cut_order(rows, route(patterns, targets, most), patterns), dict(sizes), targets


def repeating_weights(sources: list) -> list[int]:
    """Weights 1, 2, 3, 1, 2, 3, ... along the sorted sources."""
    return [1 + i % 3 for i in range(len(sources))]


def mixed_sizes(docs: DataFrame, weights=repeating_weights, most: int = 3, seed: int = 7) -> DataFrame:
    """One row for each document: doc_id, size, source_size, target and words taken."""
    rows = written(sized(docs, F.array("source"), word_count(), seed).select(
        "_row.doc_id", "_pattern", "_size", "_priority"), "mix-sizes")
    cuts, sizes, targets = plan_mix(rows, weights, most)
    of_source = [(p, sizes[s], targets[s]) for p in cuts for s in json.loads(p)]
    shares = _table(docs.sparkSession, of_source, "_pattern string, source_size long, target double")
    return copies(rows, cuts).join(shares, "_pattern").select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target",
        (F.col("_size") * F.col("_copies")).alias("taken"))


def mix(docs: DataFrame, weights=repeating_weights, most: int = 3, seed: int = 7) -> DataFrame:
    """The mixed documents themselves: a document taken n times comes n times."""
    rows = sized(docs, F.array("source"), word_count(), seed)
    small = written(rows.select("_pattern", "_size", "_priority"), "mix-sizes")
    cuts, _, _ = plan_mix(small, weights, most)
    taken = copies(rows, cuts).filter(F.col("_copies") > 0)
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select("_row.*")
