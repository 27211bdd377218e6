"""Remove passages that stand anywhere else: every byte of a 200-byte string that occurs twice.

A suffix array over all bytes would have to hold every text at once. Here each 200-byte
window chooses the smallest hash among its 32-byte grams as its anchor. Equal windows
choose equal anchors at equal places, so only windows whose anchor occurs more than once
need comparing, and only with windows of the same anchor and place. Consecutive windows
with one anchor form a region. Regions that are equal as a whole settle all their windows
at once. What remains are the edges of repeated passages; their windows are sorted as
suffixes by mergesort, where prefix hashes and binary search find the common extension of
two suffixes in logarithmic time. Windows next to each other that agree over 200 bytes are
compared byte by byte before they count.

An anchor with more than ``crowd`` different regions is not sorted in one task: the hashes
of its windows are counted by Spark instead.

A null text counts as empty. Texts shorter than 200 bytes keep all their bytes. Of repeated
rows, and of documents with equal texts, every byte stands elsewhere and goes. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hirebook.llm.common import text_or_empty, written
from hirebook.llm.exact_dedup import repeated_fingerprints
from hirebook.llm.rolling import PrefixHashes, scramble

LENGTH, GRAM = 200, 32
BLOCK = 1 << 17  # window starts looked at together
PLACE = np.uint64((1 << 20) - 1)
TEXT = ["text_hash", "n_bytes"]
REGION = "anchor long, region long, lead int, windows int"


def regions_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, region hash, start, lead (start to anchor) and windows of each region.

    ``data`` holds texts one after another, ``ends`` where each ends; no window crosses.
    """
    found = []
    span = LENGTH - GRAM + 1
    for begin in range(0, len(data) - LENGTH + 1, BLOCK):
        part = data[begin:begin + BLOCK + LENGTH - 1]
        hashes = PrefixHashes(part)
        n = len(part) - LENGTH + 1
        grams = np.arange(len(part) - GRAM + 1)
        gram = scramble(hashes.of(grams, grams + GRAM))
        # The smallest gram of each window, the leftmost of equal ones: minima from both sides of blocks of ``span``.
        keys = np.append((gram & ~PLACE) | grams.astype(np.uint64), np.full(-len(gram) % span, ~np.uint64(0))).reshape(-1, span)
        right = np.minimum.accumulate(keys, axis=1).ravel()
        left = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()
        anchor = (np.minimum(left[:n], right[span - 1:span - 1 + n]) & PLACE).astype(np.int64)
        text = np.searchsorted(ends, np.arange(begin, begin + n), side="right")
        anchor[begin + np.arange(n) + LENGTH > ends[text]] = -1
        start = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
        stop = np.append(start[1:], n)
        start, stop = start[anchor[start] >= 0], stop[anchor[start] >= 0]
        at, windows = anchor[start], stop - start
        shape = ((at - start) * 1_000 + windows).astype(np.uint64) * np.uint64(BLOCK * 2 + 1)
        region = scramble(hashes.of(start, stop + LENGTH - 1) ^ shape)
        found.append((gram[at].view(np.int64), region.view(np.int64), start + begin, at - start, windows))
    return tuple(map(np.concatenate, zip(*found))) if found else tuple(np.empty(0, np.int64) for _ in range(5))


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values one after another, and the offsets of each."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def anchored(texts: DataFrame) -> DataFrame:
    """The regions of each text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = binary_parts(batch.column("text"))
            anchor, region, start, lead, windows = regions_of(data, offsets[1:])
            row = np.searchsorted(offsets, start, side="right") - 1
            yield pa.record_batch({
                "text_hash": batch.column("text_hash").take(pa.array(row)), "n_bytes": batch.column("n_bytes").take(pa.array(row)),
                "start": pa.array((start - offsets[row]).astype(np.int32)), "anchor": anchor, "region": region,
                "lead": lead.astype(np.int32), "windows": windows.astype(np.int32)})

    return texts.mapInArrow(find, f"text_hash long, n_bytes int, start int, {REGION}")


def keyed(docs: DataFrame) -> DataFrame:
    """Texts as bytes, with what tells different texts apart."""
    text = text_or_empty()
    return docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("n_bytes"), text.cast("binary").alias("text"))


class Suffixes:
    """Suffixes of ``data`` compared over their first 200 bytes."""

    def __init__(self, data: np.ndarray) -> None:
        self.data = data
        self.hashes = PrefixHashes(data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension, by binary search over hashes of stretches."""
        same = np.zeros(len(a), np.int64)
        for step in (128, 64, 32, 16, 8, 4, 2, 1):
            to = same + step
            fits = to <= LENGTH
            to = np.where(fits, to, same)
            same = np.where(fits & (self.hashes.of(a + same, a + to) == self.hashes.of(b + same, b + to)), to, same)
        return same

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        same = self.common(a, b)
        differ = same < LENGTH
        at = np.where(differ, same, 0)
        return np.where(differ, self.data[a + at] < self.data[b + at], or_equal)

    def sort(self, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Mergesort of ``starts`` inside each group; ``group`` is sorted and tells them apart."""
        starts = starts.copy()
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        size = np.diff(np.append(first, len(group)))
        begin, size = np.repeat(first, size), np.repeat(size, size)
        width = 1
        while (busy := np.flatnonzero(size > width)).size:
            place = busy - begin[busy]
            run = place // width
            low = np.minimum((run ^ 1) * width, size[busy])
            high = np.minimum(low + width, size[busy])
            other, mine, later = low.copy(), starts[busy], (run & 1).astype(bool)
            # How many suffixes of the neighbouring run come first; equal ones keep their order.
            for _ in range(width.bit_length()):
                middle = (low + high) // 2
                searching = np.flatnonzero(low < high)
                theirs = starts[begin[busy[searching]] + middle[searching]]
                goes = self.before(theirs, mine[searching], later[searching])
                low[searching[goes]] = middle[searching[goes]] + 1
                high[searching[~goes]] = middle[searching[~goes]]
            starts[begin[busy] + (run & ~1) * width + place % width + low - other] = mine
            width *= 2
        return starts

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the suffixes agree over 200 bytes, byte by byte where the hashes do."""
        same = self.common(a, b) == LENGTH
        reach = np.arange(LENGTH)
        for part in np.array_split(np.flatnonzero(same), same.sum() // 20_000 + 1):
            same[part] = (self.data[a[part, None] + reach] == self.data[b[part, None] + reach]).all(axis=1)
        return same


def repeated_windows(anchor: np.ndarray, lead: np.ndarray, windows: np.ndarray, data: np.ndarray, offsets: np.ndarray,
                     at_once: int = 200_000) -> np.ndarray:
    """For each window of the given regions in turn, whether another region has it too.

    Equal windows have the anchor at the same place, so places are compared one stretch after
    another, each with about ``at_once`` windows.
    """
    group = np.unique(anchor, return_inverse=True)[1]
    suffixes = Suffixes(data)
    found = np.zeros(len(data) + 1, bool)
    reach = int(lead.max(initial=0)) + 1
    step = max(1, reach * at_once // max(1, int(windows.sum())))
    for place in range(0, reach, step):
        # Window i of a region has its anchor at place lead - i.
        first = np.clip(lead - place - step + 1, 0, windows).astype(np.int64)
        count = np.clip(lead - place + 1, 0, windows) - first
        row = np.repeat(np.arange(len(windows)), count)
        number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]
        key = group[row] * LENGTH + lead[row] - number
        order = np.argsort(key, kind="stable")
        ordered = suffixes.sort((offsets[row] + number)[order], key[order])
        neighbours = np.flatnonzero(key[order][1:] == key[order][:-1])
        twice = neighbours[suffixes.equal(ordered[neighbours], ordered[neighbours + 1])]
        found[ordered[twice]] = found[ordered[twice + 1]] = True
    return np.concatenate([found[a:a + n] for a, n in zip(offsets.tolist(), windows.tolist())] or [found[:0]])


def runs(anchor: np.ndarray, region: np.ndarray, windows: np.ndarray, hit: np.ndarray) -> pa.RecordBatch:
    """The stretches of repeated windows inside each region."""
    row = np.repeat(np.arange(len(windows)), windows)
    edge = np.r_[True, (row[1:] != row[:-1]) | (hit[1:] != hit[:-1])] if len(row) else np.empty(0, bool)
    begin = np.flatnonzero(edge)
    end = np.append(begin[1:], len(row))[hit[begin]] if len(row) else begin
    begin = begin[hit[begin]]
    base = (np.cumsum(windows) - windows)[row[begin]]
    return pa.record_batch({"anchor": anchor[row[begin]], "region": region[row[begin]],
                            "from": pa.array((begin - base).astype(np.int32)), "to": pa.array((end - base).astype(np.int32))})


def sort_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the regions of each anchor; they arrive sorted by anchor."""
    held: list[pa.RecordBatch] = []

    def settle(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        anchor, region = rows["anchor"].to_numpy(), rows["region"].to_numpy()
        keep = pa.array(np.unique(np.stack([anchor, region]), axis=1, return_index=True)[1])
        rows = rows.take(keep).combine_chunks()
        data, offsets = binary_parts(rows["data"].chunk(0))
        anchor, region, windows = (rows[c].to_numpy() for c in ("anchor", "region", "windows"))
        return runs(anchor, region, windows, repeated_windows(anchor, rows["lead"].to_numpy(), windows, data, offsets))

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) >= 2_000:
            rows = pa.Table.from_batches(held)
            anchors = rows["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
            if whole:
                yield settle(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
    if held:
        yield settle(pa.Table.from_batches(held))


def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each window of each region."""
    for batch in batches:
        windows = batch.column("windows").to_numpy()
        data, offsets = binary_parts(batch.column("data"))
        row = np.repeat(np.arange(len(windows)), windows)
        number = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        start = offsets[row] + number
        yield pa.record_batch({"anchor": batch.column("anchor").to_numpy()[row], "region": batch.column("region").to_numpy()[row],
                               "from": pa.array(number.astype(np.int32)), "to": pa.array((number + 1).astype(np.int32)),
                               "window": scramble(PrefixHashes(data).of(start, start + LENGTH)).view(np.int64)})


def region_bytes(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted regions, cut from one text that holds each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for text_hash, n_bytes, text, regions in zip(*(c.to_pylist() for c in batch.columns)):
                if (text_hash, n_bytes) != last:  # copies of a text give the same regions
                    rows += [(r["anchor"], r["region"], r["lead"], r["windows"], text[r["start"]:r["start"] + r["windows"] + LENGTH - 1]) for r in regions]
                last = text_hash, n_bytes
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch({n: pa.array(c, t) for n, c, t in zip(("anchor", "region", "lead", "windows", "data"), columns,
                                                                        (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))})

    by_text = wanted.groupBy(*TEXT).agg(F.collect_list(F.struct("start", "anchor", "region", "lead", "windows")).alias("regions"))
    return texts.join(by_text, TEXT).select(*TEXT, "text", "regions").mapInArrow(cut, f"{REGION}, data binary")


def repeated_stretches(docs: DataFrame, crowd: int = 20_000) -> DataFrame:
    """text_hash, n_bytes and the stretches [from, to) of bytes that stand elsewhere too."""
    texts = keyed(docs).filter(F.col("n_bytes") >= LENGTH)
    regions = anchored(texts.select(*TEXT, "text"))
    shared = repeated_fingerprints(regions.select(F.col("anchor").alias("fingerprint")))
    places = written(regions.join(shared.withColumnRenamed("fingerprint", "anchor"), "anchor").groupBy(
        *TEXT, "start", "anchor", "region", "lead", "windows").agg(F.count("*").alias("copies")), "regions")
    kinds = written(places.groupBy("anchor", "region").agg(
        F.sum("copies").alias("copies"), F.min(F.struct(*TEXT, "start", "lead", "windows")).alias("one")), "region-kinds")
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    edges = region_bytes(texts, kinds.join(mixed, "anchor").select("anchor", "region", "one.*"))
    edges = written(edges.join(mixed, "anchor"), "region-bytes")
    sorted_edges = edges.filter(F.col("kinds") <= crowd).drop("kinds").repartition("anchor").sortWithinPartitions("anchor")
    stretches = "anchor long, region long, from int, to int"
    few = sorted_edges.mapInArrow(sort_regions, stretches)
    windows = edges.filter(F.col("kinds") > crowd).drop("kinds").dropDuplicates(["anchor", "region"]).mapInArrow(hash_windows, f"{stretches}, window long")
    many = windows.join(windows.groupBy("window").count().filter("count > 1"), "window").select("anchor", "region", "from", "to")
    whole = kinds.filter("copies > 1").select("anchor", "region", F.lit(0).alias("from"), F.col("one.windows").alias("to"))
    return places.join(whole.unionByName(few).unionByName(many), ["anchor", "region"]).select(
        *TEXT, (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to") + LENGTH - 1).alias("to"))


def strip_repeats(docs: DataFrame, crowd: int = 20_000) -> DataFrame:
    """doc_id, size, merged removed spans and the remaining bytes of each document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, stretches in zip(batch.column("text").to_pylist(), batch.column("stretches").to_pylist()):
                merged, rest, at = [], [], 0
                for s in sorted((s["from"], s["to"]) for s in stretches or ()):
                    if merged and s[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], s[1])
                    else:
                        merged.append([*s])
                for a, b in merged:
                    rest.append(text[at:a])
                    at = b
                spans.append([{"from": a, "to": b} for a, b in merged])
                kept.append(b"".join([*rest, text[at:]]))
            kind = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                                   "spans": pa.array(spans, kind), "kept": pa.array(kept, pa.binary())})

    by_text = repeated_stretches(docs, crowd).groupBy(*TEXT).agg(F.collect_set(F.struct("from", "to")).alias("stretches"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return keyed(docs).join(by_text, TEXT, "left").select("doc_id", "n_bytes", "text", "stretches").mapInArrow(
        cut, f"doc_id {id_type}, n_bytes int, spans array<struct<from:int,to:int>>, kept binary")


def digests(stripped: DataFrame) -> DataFrame:
    """Sizes of what was removed, and the SHA-256 of what remains."""
    return stripped.select("doc_id", F.col("n_bytes").cast("long").alias("n_bytes"),
                           (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                           F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
