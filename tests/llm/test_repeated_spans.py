"""Removing repeated passages, against a brute-force count of all 200-byte windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from hirebook.llm import repeated_spans

LETTERS = "abcdefghij éß,."


def brute_force(texts: list[str | None]) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = bytearray(len(d) + 1)
        for i in range(len(d) - 199):
            if count[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\x01" * 200
        spans = sum(gone[i] and not gone[i - 1] for i in range(len(d)))
        rest = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), len(d) - len(rest), spans, hashlib.sha256(rest).hexdigest()))
    return out


def made_up_texts() -> list[str | None]:
    """Texts with shared passages of various lengths, near edges, copies and repetitive stretches."""
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice(LETTERS) for _ in range(n))
    passages = [word(n) for n in (150, 199, 200, 201, 260, 700)]
    texts = [word(rng.randrange(0, 300)) + rng.choice(passages) + word(rng.randrange(0, 300)) + rng.choice(passages) for _ in range(60)]
    a = word(900)
    texts += [a[:500], a[250:], a[100:420], a, a, "ab" * 400, "x" * 1000, "ab" * 90 + word(50), None, "", word(199), word(5000)]
    return texts


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_equals_brute_force(spark, crowd):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = repeated_spans.digests(repeated_spans.strip_repeats(docs, crowd)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == brute_force(texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, start int, anchor string")
    assert repeated_spans.strip_repeats(docs).collect() == []
