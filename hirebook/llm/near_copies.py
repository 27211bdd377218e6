"""Find documents whose sets of five-word shingles overlap by 80 % or more (Jaccard).

Each text has a MinHash signature that gives it a label in each of several trees: texts that
share a prefix of their labels in some tree are candidates. Prefixes have two fixed lengths,
the whole label and the longest with which pairs at the threshold reach the wanted recall. At first each
node, of long and short prefixes, compares its members with one centre only, so a large
group of near copies becomes one class through a number of comparisons that grows with its
size, not with its square. Then the candidates that are not in one class yet are compared,
if they have one of their rarest shingles in common, as all near copies do.
Every link is verified on the words of both texts. Links are counted once the classes are
known: both ends of a link are in one class, so each class is cut into blocks, and every two
blocks are compared as a whole, without a row for each pair.

Texts with equal shingle sets count as one text throughout. A text of one to four words has
one shingle, all its words; texts without words are in no class but their own. Null texts
count as empty, null ids come last when a class is named. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType

from hirebook.llm.common import row_number_id, text_or_empty, written
from hirebook.llm.graph import components
from hirebook.llm.rolling import PrefixHashes, scramble

WORDS, THRESHOLD = 5, 0.8
TREES, DEPTH = 16, 8
SHINGLES_AT_ONCE = 100_000
# Texts and shingles in a block of a class, and shingles compared at once.
BLOCK_TEXTS, BLOCK_SHINGLES, COLUMNS = 512, 2_000_000, 4096
SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
PLACES = np.random.default_rng(5).integers(1, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = np.random.default_rng(6).integers(1, 2**63, (TREES * DEPTH, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LEVELS = np.random.default_rng(7).integers(1, 2**63, DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_length(recall: float, threshold: float = THRESHOLD) -> int:
    """The longest prefix that pairs at the threshold share in some tree with this probability."""
    return max(d for d in range(1, DEPTH + 1) if d == 1 or 1 - (1 - threshold**d)**TREES >= recall)


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text."""
    data = np.frombuffer(text, np.uint8)
    edge = np.diff(np.r_[True, SPACE[data], True].astype(np.int8))
    start, end = np.flatnonzero(edge < 0), np.flatnonzero(edge > 0)
    words = scramble(PrefixHashes(data).of(start, end))
    n = max(1, len(words) - WORDS + 1) if len(words) else 0
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(PLACES[:len(words)]):
        total += words[i:i + n] * factor
    return np.unique(scramble(total))


def labels(hashes: np.ndarray, short: int) -> tuple[np.ndarray, np.ndarray, bytes]:
    """For each tree, the hash of the label's whole length and of its first ``short`` values; and a byte of each value."""
    lowest = np.full(TREES * DEPTH, ~np.uint64(0))
    for part in range(0, len(hashes), 256):
        lowest = np.minimum(lowest, (scramble(hashes[part:part + 256] * FACTORS)).min(axis=1))
    values = scramble(lowest)
    steps = values.reshape(TREES, DEPTH) * LEVELS
    return scramble(steps.sum(axis=1)), scramble(steps[:, :short].sum(axis=1)), (values >> np.uint64(56)).astype(np.uint8).tobytes()


def sketched(docs: DataFrame, recall: float) -> DataFrame:
    """One row for each document with the identity of its shingle set and its labels."""
    short = prefix_length(recall)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, long_labels, short_labels, signatures = [], [], [], []
            for text in batch.column("text"):
                found = shingles(text.as_buffer().to_pybytes())
                sets.append(scramble(found * np.uint64(3)).sum() if len(found) else None)
                a, b, signature = labels(found, short) if len(found) else (found, found, None)
                signatures.append(signature)
                long_labels.append(a.view(np.int64))
                short_labels.append(b.view(np.int64))
            sets = pa.array([None if s is None else int(np.uint64(s).view(np.int64)) for s in sets], pa.int64())
            kind = pa.list_(pa.int64())
            yield pa.record_batch([*batch.columns[:-1], sets, pa.array(long_labels, kind), pa.array(short_labels, kind),
                                   pa.array(signatures, pa.binary())], names=[*batch.schema.names[:-1], "shingle_set", "long", "short", "signature"])

    text = text_or_empty()
    rows = docs.select("_number", F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       F.octet_length(text).alias("n_bytes"), text.cast("binary").alias("text"))
    return rows.mapInArrow(sketch, "_number long, doc_id long, text_hash long, n_bytes int, shingle_set long, long array<long>, short array<long>, signature binary")


@F.arrow_udf(DoubleType())
def agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of equal values in two signatures."""
    x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(len(c), TREES * DEPTH) for c in (a, b))
    return pa.array((x == y).mean(axis=1))


def likely(signed: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs (a, b) whose signatures do not rule them out.

    Left out are pairs whose signatures agree less than the threshold demands by five
    standard deviations, before any text is fetched.
    """
    slack = 5 * (threshold * (1 - threshold) / (TREES * DEPTH)) ** 0.5
    return signed.filter(agreement("sign_a", "sign_b") >= threshold - slack).select("a", "b").distinct()


def verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of shingle sets whose texts overlap enough."""

    @F.arrow_udf("double")
    def overlap(a: pa.Array, b: pa.Array) -> pa.Array:
        known: dict[bytes, np.ndarray] = {}
        out = []
        for x, y in zip(a.to_pylist(), b.to_pylist()):
            if x not in known:  # pairs with one centre follow each other
                known = {x: shingles(x)}
            first, second = known[x], shingles(y)
            both = len(np.intersect1d(first, second, assume_unique=True))
            out.append(both / (len(first) + len(second) - both))
        return pa.array(out, pa.float64())

    first = texts.select(F.col("shingle_set").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("shingle_set").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(second, "b").join(first, "a")
    return joined.filter(overlap("text_a", "text_b") >= threshold).select("a", "b")


def centre_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Each set with the centre of every node it is in; the centre differs from tree to tree."""
    nodes = sets.select("shingle_set", F.posexplode(F.concat("long", "short")).alias("tree", "node"))
    turn = F.struct(F.xxhash64("tree", "shingle_set"), "shingle_set")
    centres = nodes.groupBy("tree", "node").agg(F.min(turn).alias("centre"), F.count("*").alias("members")).filter("members > 1")
    pairs = nodes.join(centres, ["tree", "node"]).select(F.col("centre.shingle_set").alias("a"), F.col("shingle_set").alias("b")).filter(
        "a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sign = sets.select("shingle_set", "signature")
    return likely(pairs.join(sign.toDF("b", "sign_b"), "b").join(sign.toDF("a", "sign_a"), "a"), threshold)


def shingle_rows(texts: DataFrame) -> DataFrame:
    """One row for each shingle of each set, with the size of the set."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, text in zip(batch.column("shingle_set").to_pylist(), batch.column("text")):
                found = shingles(text.as_buffer().to_pybytes())
                for part in np.split(found, range(SHINGLES_AT_ONCE, len(found), SHINGLES_AT_ONCE)):
                    yield pa.record_batch({"shingle_set": pa.array(np.full(len(part), number)), "size": pa.array(np.full(len(part), len(found))),
                                           "shingle": pa.array(part.view(np.int64))})

    return texts.select("shingle_set", "text").mapInArrow(split, "shingle_set long, size long, shingle long")


def open_pairs(sets: DataFrame, classes: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs that share a node but no class yet, and that can overlap enough.

    Many texts around one common passage fill a node without being near copies. Two sets
    that overlap by ``threshold`` also share one of the rarest shingles of each: if none of
    the ``n - threshold * n + 1`` rarest of a set's n shingles is shared, too few are left.
    The first they share, in order of rarity, must also have enough shingles after it in
    both sets. So only pairs with such a shingle are formed, and no near copy is missed.
    """
    own = F.coalesce("component", "shingle_set")
    classed = sets.join(classes, sets["shingle_set"] == classes["node"], "left").select("shingle_set", own.alias("class"), "short", "signature")
    nodes = classed.select("shingle_set", "class", F.posexplode("short").alias("tree", "node"))
    split = nodes.groupBy("tree", "node").agg(F.min("class").alias("main"), F.max("class").alias("other")).filter("main != other")
    undecided = nodes.join(split, ["tree", "node"]).select("shingle_set").distinct()
    rows = written(shingle_rows(texts.join(undecided, "shingle_set")), "shingles")
    holders = rows.groupBy("shingle").agg(F.count("*").alias("holders"))
    rarest = F.row_number().over(Window.partitionBy("shingle_set").orderBy("holders", "shingle"))
    enough = F.ceil(F.col("size") * threshold - 1e-9)
    rare = rows.join(holders, "shingle").withColumn("place", rarest).filter(
        (F.col("place") <= F.col("size") - enough + 1) & (F.col("holders") > 1))
    rare = written(rare.join(classed, "shingle_set").select(
        "shingle", "shingle_set", "size", (F.col("size") - F.col("place") + 1).alias("left"), "class", "short", "signature"), "rare-shingles")
    a, b = rare.alias("a"), rare.alias("b")
    needed = (F.col("a.size") + F.col("b.size")) * (threshold / (1 + threshold)) - 1e-9
    fits = ((F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.shingle_set") < F.col("b.shingle_set")) & (F.col("a.class") != F.col("b.class"))
            & (F.least("a.left", "b.left") >= needed) & F.arrays_overlap("a.short", "b.short"))
    return likely(a.join(b, fits).select(F.col("a.shingle_set").alias("a"), F.col("b.shingle_set").alias("b"),
                                         F.col("a.signature").alias("sign_a"), F.col("b.signature").alias("sign_b")), threshold)


def overlaps(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """The Jaccard overlap of each set of ``first`` with each of ``second``."""
    sizes = [np.array([len(x) for x in side]) for side in (first, second)]
    values = [np.concatenate(side) for side in (first, second)]
    common = np.intersect1d(*(np.unique(v) for v in values))
    cells = []
    for value, size in zip(values, sizes):
        column = np.minimum(np.searchsorted(common, value), max(len(common) - 1, 0))
        held = common[column] == value if len(common) else np.zeros(len(value), bool)
        column, row = column[held], np.repeat(np.arange(len(size)), size)[held]
        order = np.argsort(column, kind="stable")
        cells.append((column[order], row[order]))
    both = np.zeros((len(first), len(second)))
    for start in range(0, len(common), COLUMNS):
        parts = []
        for (column, row), size in zip(cells, sizes):
            a, b = np.searchsorted(column, [start, start + COLUMNS])
            part = np.zeros((len(size), min(COLUMNS, len(common) - start)), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            parts.append(part)
        both += parts[0] @ parts[1].T
    return both / (sizes[0][:, None] + sizes[1] - both)


def count_links(sets: DataFrame, classes: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """For each set in a class with others, the documents of other sets that overlap with it enough."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                found = shingles(text.as_buffer().to_pybytes()).view(np.int64)
                yield pa.record_batch([*(c.slice(i, 1) for c in batch.columns[:-1]), pa.array([len(found)], pa.int64()), pa.array([found], pa.list_(pa.int64()))],
                                      names=[*batch.schema.names[:-1], "size", "shingles"])

    def compare(group: pa.Table) -> pa.Table:
        sides = [group.filter(pa.compute.equal(group["block"], group[side][0])) for side in ("first", "second")]
        held = [[x.values.to_numpy().view(np.uint64) for x in side["shingles"]] for side in sides]
        number, copies = ([side[name].to_numpy() for side in sides] for name in ("shingle_set", "copies"))
        linked = (overlaps(*held) >= threshold) & (number[0][:, None] != number[1])
        found = [(number[0], linked @ copies[1])]
        if group["first"][0] != group["second"][0]:
            found.append((number[1], copies[0] @ linked))
        return pa.table({"shingle_set": np.concatenate([f[0] for f in found]), "partners": np.concatenate([f[1] for f in found])})

    members = classes.select(F.col("node").alias("shingle_set"), F.col("component").alias("class")).join(sets.select("shingle_set", "copies"), "shingle_set")
    rows = written(members.join(texts, "shingle_set").select("shingle_set", "class", "copies", "text").mapInArrow(
        split, "shingle_set long, class long, copies long, size long, shingles array<long>"), "class-shingles")
    blocks = rows.groupBy("class").agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    # Few classes have several blocks, so no class has to meet in one task to learn its number.
    placed = rows.join(F.broadcast(blocks.filter("blocks > 1")), "class", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long"))).withColumn(
        "block", F.pmod(F.xxhash64("shingle_set"), "blocks"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "class", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "shingle_set", "copies", "shingles").repartition("class", "first", "second")
    found = met.groupBy("class", "first", "second").applyInArrow(compare, "shingle_set long, partners long")
    return found.groupBy("shingle_set").agg(F.sum("partners").alias("partners"))


def classified(docs: DataFrame, threshold: float = THRESHOLD, recall: float = 0.999, with_links: bool = True) -> DataFrame:
    """_number, doc_id, class of near copies (its first document), class size and links.

    Without ``with_links`` only links to documents with the same shingles are counted.
    """
    sketches = written(sketched(docs, recall), "sketches")
    sets = written(sketches.filter("shingle_set is not null").groupBy("shingle_set").agg(
        F.min(F.struct("text_hash", "n_bytes")).alias("text"), F.count("*").alias("copies"),
        F.first("long").alias("long"), F.first("short").alias("short"),
        F.first("signature").alias("signature")), "shingle-sets")
    # Only sets that share a node with another are ever compared.
    nodes = sets.select("shingle_set", F.posexplode("short").alias("tree", "node"))
    shared = nodes.groupBy("tree", "node").agg(F.count("*").alias("members")).filter("members > 1")
    compared = nodes.join(shared, ["tree", "node"]).select("shingle_set").distinct()
    wanted = sets.join(compared, "shingle_set").select("shingle_set", "text.*")
    body = text_or_empty()
    texts = docs.select(F.xxhash64(body).alias("text_hash"), F.octet_length(body).alias("n_bytes"), body.cast("binary").alias("text"))
    texts = written(texts.join(wanted, ["text_hash", "n_bytes"]).dropDuplicates(["shingle_set"]).select("shingle_set", "text"), "compared-texts")

    links = written(verified(centre_pairs(sets, threshold), texts, threshold), "links")
    classes = components(links)
    more = written(verified(open_pairs(sets, classes, texts, threshold), texts, threshold), "links")
    links = links.union(more).distinct()
    classes = components(links)

    partners = count_links(sets, classes, texts, threshold) if with_links else sets.limit(0).select("shingle_set", F.lit(0).alias("partners"))
    own = F.coalesce("component", "shingle_set")
    of_set = sets.join(classes, sets["shingle_set"] == classes["node"], "left").join(partners, "shingle_set", "left").select(
        "shingle_set", own.alias("class"), "copies", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    first_of_set = sketches.groupBy("shingle_set").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_number")).alias("first"))
    of_class = of_set.join(first_of_set, "shingle_set").groupBy("class").agg(F.min("first").alias("first"), F.sum("copies").alias("class_size"))
    named = written(of_set.join(of_class, "class").select("shingle_set", "first", "class_size", "n_links"), "classes")
    return sketches.join(named, "shingle_set", "left").select(
        "_number", "doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("first._number") == F.col("_number"), F.lit(True)).alias("first"))


def near_copies(docs: DataFrame, threshold: float = THRESHOLD, recall: float = 0.999) -> DataFrame:
    """One row for each document: its class of near copies, the class's size and the document's links."""
    rows = docs.select(row_number_id().alias("_number"), "doc_id", "text")
    return classified(rows, threshold, recall).select("doc_id", "class_id", "class_size", "n_links")


def drop_near_copies(docs: DataFrame, threshold: float = THRESHOLD, recall: float = 0.999) -> DataFrame:
    """The first document of each class of near copies, with all its columns."""
    rows = written(docs.select(F.struct("*").alias("_row"), row_number_id().alias("_number")), "numbered-texts")
    found = classified(rows.select("_number", "_row.doc_id", "_row.text"), threshold, recall, with_links=False)
    return rows.join(found.filter(~F.col("first")).select("_number"), "_number", "left_anti").select("_row.*")
