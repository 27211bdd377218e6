"""Resampling, fill-in-the-middle and packing against plain one-by-one versions, with odd rows."""

import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirebook.llm import fill_in_middle, packing, resampling

random.seed(5)
WORDS = ["rent", "Crane", "día", "日本語", "x" * 300, "7", "lift", "the", "a" * 129, "b" * 128]
# Texts made up for the tests: odd characters, sentinels, repeats, one word without an end.
TEXTS = [None, "", " ", "one", "a <P> b", "<", "<<S", "P>é<M", "🙂🙂 é\n\nx", "z" * 5000, "\x00\x1fA\x7fb", " " * 300,
         "same text here", "same text here", "a<|endoftext|>b"] \
    + [random.choice([" ", "\n", ", "]).join(random.choices(WORDS, k=random.randint(1, 60))) for _ in range(120)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{min(i % 7, 3)}" if i % 11 else None, 0, 0) for i, t in enumerate(TEXTS)]
    rows += [(None, "a row without an id", "s1", 0, 0), (5, "<", "s1", 0, 0)]
    # The last two columns clash with names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score int, place int").repartition(5).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def draws(seed, doc_id):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def test_fill_in_middle_equals_plain_slicing_and_comes_back(docs):
    rows = fill_in_middle.restored(fill_in_middle.rearranged(docs)).collect()
    expected = Counter()
    for doc in docs.collect():
        text = doc.text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        h1, h2, h3, h4 = draws(1, doc.doc_id)
        a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            row = "plain", None, None, text
        elif h4 % 100 < 20:
            row = "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            row = "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"
        expected[doc.doc_id, len(units), *row, text] += 1
    assert Counter(map(tuple, rows)) == expected
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_span_checksums_of_every_length():
    data = random.randbytes(700)
    starts, ends, at = [], [], 3
    for n in (1, 4, 127, 128, 129, 256, 3, 1):
        starts.append(at)
        ends.append(at + n)
        at += n + 1
    import numpy as np
    got = resampling.crc32_of_spans(np.frombuffer(data, np.uint8), np.array(starts), np.array(ends))
    assert got.tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]


def word_features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_resampling_equals_counting_one_by_one(docs, spark):
    target = spark.createDataFrame([("the crane, the lift",), (None,), ("Rent the crane 7",)], "text string")
    counts = [Counter(zlib.crc32(f.encode()) % 10000 for row in table.collect() for f in word_features(row.text)[1])
              for table in (docs, target)]
    everything, wanted = (sum(c.values()) for c in counts)
    scored = []
    for doc in docs.collect():
        n_words, found = word_features(doc.text)
        gains = [math.floor(1000 * math.log((counts[1][b] + 1) * (everything + 10000) / ((counts[0][b] + 1) * (wanted + 10000))))
                 for b in (zlib.crc32(f.encode()) % 10000 for f in found)]
        weight = sum(gains) // len(gains) if gains else 0
        noise = math.floor(-1000 * math.log(-math.log((draws(7, doc.doc_id)[0] + 0.5) / 4294967296)))
        scored.append((doc.doc_id, n_words, len(found), weight, weight + noise))
    long_enough = sorted((s for s in scored if s[1] >= 20), key=lambda s: (-s[4], -1 if s[0] is None else s[0]))
    drawn = {s: i + 1 for i, s in enumerate(long_enough[:25 * len(long_enough) // 100])}
    assert len(drawn) > 10
    assert Counter(map(tuple, resampling.resampled(docs, target).collect())) == Counter((*s, drawn.get(s)) for s in scored)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(pieces, window):
    """Check that the pieces fill all sequences without gaps; return each sequence's pieces in order."""
    sequences = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sum(q.length for q in sequences[p.sequence_id]) and len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append(p)
    filled = [sum(p.length for p in sequences[i]) for i in range(len(sequences))]
    assert all(n == window for n in filled[:-1]) and 0 < filled[-1] <= window
    return sequences


def test_packing_keeps_every_token_once(docs, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    expected = Counter()
    for doc in docs.collect():
        expected[doc.doc_id, (*library.encode(doc.text or "", add_special_tokens=False).ids, 1)] += 1
    pieces = packing.packed(docs, tokenizer_file, window=64, longest=16).collect()
    packed_sequences(pieces, 64)
    parts = defaultdict(list)
    for p in pieces:
        parts[p.doc_id, p.doc_tokens].append((p.start, struct.unpack(f"<{p.length}I", p.ids)))
    found = Counter()
    for (doc_id, _), own in parts.items():
        copies = sum(start == 0 for start, _ in own)  # the test's repeated row has the same pieces twice
        ids = tuple(i for _, piece in sorted(own)[::copies] for i in piece)
        found[doc_id, ids] += copies
    assert found == expected


def test_every_stretch_of_sequences_keeps_the_mixture(docs, tokenizer_file):
    longest, window = 16, 64
    pieces = packing.packed(docs, tokenizer_file, window=window, longest=longest).collect()
    total = Counter()
    for p in pieces:
        total[p.source] += p.length
    given, n = Counter(), sum(total.values())
    for sequence in packed_sequences(pieces, window).values():
        for p in sequence:
            given[p.source] += p.length
        served = sum(given.values())
        assert all(abs(given[s] - served * total[s] / n) <= longest * len(total) + window for s in total)


def test_given_weights_set_the_mixture_until_a_source_runs_dry(spark, tokenizer_file):
    docs = spark.createDataFrame([(i, "the crane " * 50, "ab"[i % 2]) for i in range(200)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 3.0)], "source string, weight double")
    pieces = packing.packed(docs, tokenizer_file, window=128, longest=16, weights=weights).collect()
    first = [p for p in pieces if p.sequence_id < 40]
    assert abs(sum(p.length for p in first if p.source == "a") / (40 * 128) - 0.75) < 0.02


def test_white_space_beyond_the_faster_library(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = packing.ByteEncoder(f.read())
    text = "a" + " " * 1_000_000 + "b"
    assert encoder.encode(text).tolist() == encoder.library.encode(text, add_special_tokens=False).ids


def test_empty_tables(empty, docs, tokenizer_file):
    assert fill_in_middle.digests(fill_in_middle.restored(fill_in_middle.rearranged(empty))).count() == 0
    assert resampling.resampled(empty, docs).count() == 0
    assert resampling.resampled(docs, empty).filter(F.col("rank").isNotNull()).count() > 0
    assert packing.digests(packing.packed(empty, tokenizer_file)).count() == 0
