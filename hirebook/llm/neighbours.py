"""Approximate nearest neighbours on a graph built by NN-descent.

Vectors are first put in order a few times, each time by their nearest of some pivots and a
random direction, and compared inside short stretches of each order. That gives every vector
some neighbours. Then rounds of Spark joins bring together the neighbours of each vector, in
both directions, so that it gets to know its neighbours' neighbours. A pair is introduced
only while one of its links is new, and only pairs closer than what one side already has
travel on. Rounds end when few links change. A query searches greedily: from its own place
in the graph it follows the links of the closest vectors found so far, until they lead to
no closer one. Distances are Euclidean; those of results are in double precision.

Equal vectors are one node of the graph, so a vector that a third of all rows share does
not fill up the neighbourhoods; of its rows only the ``k + 1`` smallest ids can be results.
Pivots are a sample of ``orders`` times ``pivots`` vectors; everything else covers all rows.

Vectors that are null, zero, or hold null or non-finite numbers take no part, and neither
do rows without an id or with another length than most. Equal rows count once. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType

from hirebook.llm.common import written

# A node with its neighbours, nearest first. Rows that only propose neighbours hold no embedding.
PLACES = "node long, embedding array<float>, near array<long>, distance array<float>, fresh array<boolean>"


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding) that can take part."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)).distinct()
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("embedding") == (sizes["size"] if sizes else 0))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``node``, in batches that never part the rows of a node."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        node = batch.column("node").to_numpy()
        cut = int(np.searchsorted(node, node[-1]))
        if held and (cut or held[-1].column("node")[-1].as_py() != node[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks().to_batches()[0]
            held = []
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def runs(node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the rows of each node start and end."""
    starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    return starts, np.append(starts[1:], len(node))


def between(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of all rows of ``a`` to all of ``b``, in single precision."""
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def closest(node: np.ndarray, near: np.ndarray, distance: np.ndarray, fresh: np.ndarray, k: int) -> list[np.ndarray]:
    """The k closest neighbours of each node, each once; a neighbour known before stays known."""
    links = [node, near, distance, fresh]
    if len(node):
        order = np.lexsort((fresh, near, node))
        links = [column[order] for column in links]
        first = np.r_[True, (links[0][1:] != links[0][:-1]) | (links[1][1:] != links[1][:-1])]
        links = [column[first] for column in links]
        order = np.lexsort((links[1], links[2], links[0]))
        links = [column[order] for column in links]
        starts, ends = runs(links[0])
        some = np.arange(len(order)) - np.repeat(starts, ends - starts) < k
        links = [column[some] for column in links]
    return links


def places(links: list[np.ndarray], node: np.ndarray, embedding: pa.Array | None = None) -> pa.RecordBatch:
    """One row for each of the sorted ``node``, with its ``links``."""
    ends = pa.array(np.append(np.searchsorted(links[0], node), len(links[0])).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(column)) for column in links[1:]]
    if embedding is None:
        embedding = pa.nulls(len(node), pa.list_(pa.float32()))
    return pa.record_batch([pa.array(node), embedding, *lists], names=["node", "embedding", "near", "distance", "fresh"])


def settle(proposed: DataFrame, k: int) -> DataFrame:
    """One row for each node with the k closest of all neighbours proposed to it."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            sizes = pa.compute.list_value_length(rows.column("near")).to_numpy()
            links = [np.repeat(rows.column("node").to_numpy(), sizes)]
            links += [rows.column(name).flatten().to_numpy(zero_copy_only=False) for name in ("near", "distance", "fresh")]
            own = rows.filter(rows.column("embedding").is_valid())
            yield places(closest(*links, k), own.column("node").to_numpy(), own.column("embedding"))

    return written(proposed.repartition("node").sortWithinPartitions("node").mapInArrow(choose, PLACES), "graph")


def first_graph(nodes: DataFrame, k: int, orders: int, pivots: int, stretch: int) -> DataFrame:
    """Neighbours found inside short stretches of several orders of all vectors, and among the pivots."""
    sample = nodes.orderBy(F.xxhash64("node")).limit(max(orders * pivots, k + 1)).collect()
    ids, sample = np.array([r["node"] for r in sample]), np.array([r["embedding"] for r in sample], dtype=np.float32)
    directions = np.random.default_rng(11).normal(size=(orders, sample.shape[1]))

    def to_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("node")
            node = batch.column("node").to_numpy()
            distance = between(matrix(batch.column("embedding")), sample)
            row, pivot = np.nonzero(node[:, None] != ids)
            links = closest(node[row], ids[pivot], distance[row, pivot], np.ones(len(row), bool), k)
            yield places(links, node, batch.column("embedding"))

    def place(turn: int):
        centres = sample[turn % len(sample)::orders]

        def by_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = matrix(batch.column("embedding"))
                cell = between(vectors, centres).argmin(axis=1)
                yield pa.record_batch([pa.array(cell.astype(np.int32)), pa.array(vectors @ directions[turn]), *batch.columns],
                                      names=["cell", "at", *batch.schema.names])

        return by_pivot

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, stretch):
                part = batch.slice(start, stretch).sort_by("node")
                node, vectors = part.column("node").to_numpy(), matrix(part.column("embedding"))
                if len(node) > 1:
                    distance = between(vectors, vectors)
                    np.fill_diagonal(distance, np.inf)
                    some = min(k, len(node) - 1)
                    best = np.argpartition(distance, some - 1, axis=1)[:, :some]
                    flat = [np.repeat(node, some), node[best].ravel(), np.take_along_axis(distance, best, axis=1).ravel()]
                    yield places(closest(*flat, np.ones(best.size, bool), k), node)

    found = [nodes.mapInArrow(to_pivots, PLACES)]
    for turn in range(orders):
        placed = nodes.mapInArrow(place(turn), "cell int, at double, node long, embedding array<float>")
        in_order = placed.repartitionByRange("cell", "at").sortWithinPartitions("cell", "at")
        found.append(in_order.select("node", "embedding").mapInArrow(compare, PLACES))
    return settle(reduce(DataFrame.union, found), k)


def nearest(edges: DataFrame, k: int, order: Column | str = "distance") -> DataFrame:
    """The first k neighbours of each node; each task keeps only its own first k before they move."""
    place = F.row_number().over(Window.partitionBy("node").orderBy(order, "near"))
    return edges.withColumn("_place", place).filter(F.col("_place") <= k).drop("_place")


def backwards(links: DataFrame) -> DataFrame:
    """The same links, seen from their other ends."""
    rest = [name for name in links.columns if name not in ("node", "near")]
    return links.select(F.col("near").alias("node"), F.col("node").alias("near"), *rest)


def descend(graph: DataFrame, k: int) -> DataFrame:
    """One round: the neighbours of each node, in both directions, get to know each other."""
    links = graph.select("node", F.inline(F.arrays_zip("near", "fresh")))
    around = links.union(nearest(backwards(links), k, F.xxhash64("near", "node")))
    # How close a vector must be to become a neighbour.
    reach = F.when(F.size("distance") == k, F.element_at("distance", -1)).otherwise(float("inf")).cast("float")
    members = graph.select(F.col("node").alias("near"), "embedding", reach.alias("reach"))

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            near, reach = rows.column("near").to_numpy(), rows.column("reach").to_numpy()
            fresh = rows.column("fresh").to_numpy(zero_copy_only=False)
            vectors, found = matrix(rows.column("embedding")), []
            for start, end in zip(*runs(rows.column("node").to_numpy())):
                new = start + np.flatnonzero(fresh[start:end])
                distance = between(vectors[start:end], vectors[new])
                other = near[start:end, None] != near[new]
                a, b = np.nonzero(other & (distance < reach[start:end, None]))
                found.append((near[start + a], near[new[b]], distance[a, b]))
                a, b = np.nonzero(other & (distance < reach[new]))
                found.append((near[new[b]], near[start + a], distance[a, b]))
            flat = [np.concatenate(column) for column in zip(*found)]
            links = closest(*flat, np.ones(len(flat[0]), bool), k)
            yield places(links, np.unique(links[0]))

    gathered = around.join(members, "near").select("node", "near", "fresh", "embedding", "reach")
    proposed = gathered.repartition("node").sortWithinPartitions("node").mapInArrow(introduce, PLACES)
    known = graph.withColumn("fresh", F.transform("fresh", lambda _: F.lit(False)))
    return settle(known.union(proposed), k)


def build_graph(nodes: DataFrame, k: int = 24, orders: int = 4, pivots: int = 12, stretch: int = 2048, changing: float = 0.1) -> DataFrame:
    """The k nearest neighbours of each node (node, near, distance), approximately.

    Rounds end when at most the share ``changing`` of all links is new.
    """
    graph = first_graph(nodes.select("node", F.col("embedding").cast("array<float>").alias("embedding")), k, orders, pivots, stretch)
    new = F.sum(F.size(F.filter("fresh", lambda x: x))) / F.sum(F.size("fresh"))
    while True:
        graph = descend(graph, k)
        if (graph.agg(new).first()[0] or 0) <= changing:
            return graph.select("node", F.inline(F.arrays_zip("near", "distance")))


@F.arrow_udf(DoubleType())
def euclidean(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(np.sqrt(((matrix(a).astype(np.float64) - matrix(b)) ** 2).sum(axis=1)))


def search(starts: DataFrame, graph: DataFrame, nodes: DataFrame, width: int = 250) -> DataFrame:
    """(node, near, distance) of the ``width`` closest nodes that a greedy search from each start finds."""
    # Links count in both directions; a node that many point to keeps its closest ones.
    links = graph.select("node", "near").union(nearest(backwards(graph), 24).select("node", "near"))
    links = links.groupBy("node").agg(F.collect_set("near").alias("links"))
    vectors = nodes.select("node", F.col("embedding").cast("array<float>").alias("embedding"))
    stops = written(vectors.join(links, "node", "left").withColumnRenamed("node", "near"), "stops")
    own = written(vectors.join(starts, "node").withColumnRenamed("embedding", "own"), "own")

    def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            node, near, distance = (rows.column(name).to_numpy() for name in ("node", "near", "distance"))
            links, out = rows.column("links"), []
            for start, end in zip(*runs(node)):
                best = start + np.lexsort((near[start:end], distance[start:end]))[:width]
                reach = distance[best[-1]] if len(best) == width else np.inf
                # Only nodes reached in this step still have their links with them.
                ask = np.setdiff1d(links.take(pa.array(best)).flatten().to_numpy(), near[start:end])
                out.append((np.full(len(best) + len(ask), node[start]), np.r_[near[best], ask],
                            np.r_[distance[best], np.full(len(ask), reach)], np.arange(len(best) + len(ask)) >= len(best)))
            yield pa.record_batch([np.concatenate(column) for column in zip(*out)], names=["node", "near", "distance", "ask"])

    found = starts.select("node", F.col("node").alias("near"), F.lit(float("inf")).alias("distance"), F.lit(True).alias("ask"))
    while not found.filter("ask").isEmpty():
        asked = found.filter("ask").withColumnRenamed("distance", "reach").join(own, "node").join(stops, "near")
        met = asked.select("node", "near", euclidean("own", "embedding").alias("distance"), "links", "reach").filter("distance < reach").drop("reach")
        before = found.filter("not ask").select("node", "near", "distance", F.lit(None).cast("array<long>").alias("links"))
        step = before.union(met).repartition("node").sortWithinPartitions("node")
        found = written(step.mapInArrow(advance, "node long, near long, distance double, ask boolean"), "found")
    exact = nodes.select("node", "embedding")
    pairs = found.filter("node != near").select("node", "near").join(exact.join(starts, "node").withColumnRenamed("embedding", "own"), "node")
    return pairs.join(exact.withColumnRenamed("node", "near"), "near").select("node", "near", euclidean("own", "embedding").alias("distance"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, **graph_options) -> DataFrame:
    """query_id, rank, vec_id and score (distance) of the k nearest rows found for each query."""
    rows = written(usable(vectors), "vectors")
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    some = rows.withColumn("place", place).filter(F.col("place") <= k + 1)
    nodes = written(some.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.array_sort(F.collect_list("vec_id")).alias("ids")), "nodes")
    queries = written(rows.filter(is_query).join(nodes.select("embedding", "node"), "embedding").select(F.col("vec_id").alias("query_id"), "node"), "queries")
    starts = queries.select("node").distinct()
    ids = nodes.select(F.col("node").alias("near"), "ids")
    same = starts.select("node", F.col("node").alias("near"), F.lit(0.0).alias("distance"))
    if nodes.count() > 1:
        plain = nodes.select("node", "embedding")
        same = same.union(search(starts, build_graph(plain, **graph_options), plain))
    results = same.join(ids, "near").select("node", "distance", F.explode("ids").alias("vec_id"))
    # One more than needed, as a query's own row is among them.
    results = nearest(results.select("node", F.col("vec_id").alias("near"), "distance"), k + 1)
    results = queries.join(results, "node").filter("query_id != near")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "near"))
    return results.select("query_id", rank.alias("rank"), F.col("near").alias("vec_id"), F.col("distance").alias("score")).filter(F.col("rank") <= k)
