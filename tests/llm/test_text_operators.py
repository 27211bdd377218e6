"""The text operators on small made-up rows, against brute force, the library or an exact round trip."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirebook.llm import bpe, exact_dedup, licenses, mixing, near_copies, neighbours, token_counts, toxicity, warc

# Made-up texts with nulls, empty and repeated rows, ties, and columns whose names clash with results.
SCHEMA = "doc_id long, text string, source string, kept string, size int"
WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    long = text(200)
    near = " ".join(long.split()[:195] + ["changed"] * 5)
    texts = [text(rng.randrange(0, 60)) for _ in range(40)] + [
        None, "", " ", long, long, long.replace(" ", "\n"), long + " ", near, "x" * 9000, "Under the MIT-license, cc by nc", "one two"]
    out = [(i, t, rng.choice(["a", "b", "é", None]), "k", 1) for i, t in enumerate(texts)]
    return [*out, (None, long, "a", "k", 1), out[3], out[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain(text: str | None) -> str:
    return "".join((text or "").split())


def test_exact_copies(docs, rows, nothing):
    got = exact_dedup.copy_groups(docs).collect()
    assert len(got) == len(rows)
    assert sum(r["kept"] for r in got) == len({plain(r[1]) for r in rows}) == exact_dedup.drop_copies(docs).count()
    assert sorted(r["text_sha256"] for r in got) == sorted(hashlib.sha256(plain(r[1]).encode()).hexdigest() for r in rows)
    long = next(r for r in got if r["doc_id"] == 43)
    assert (long["keep_id"], long["group_size"]) == (46, 5)  # the copy with a trailing space is the longest
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.copy_groups(nothing).count() == 0


def test_mix_meets_targets(docs, rows, nothing):
    got = mixing.mixed_sizes(docs).collect()
    assert len(got) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in got)
    assert sum({r["source_size"]: r["target"] for r in got}.values()) == pytest.approx(sum(r["size"] for r in got))
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mixed_sizes(docs).collect()), key=str)
    assert mixing.mixed_sizes(nothing).count() == 0 and mixing.mix(docs).columns == docs.columns


def test_mix_passes_over_a_document_longer_than_the_words_missing(spark):
    # One long document and many short ones; every seed puts the long one elsewhere in the order.
    rows = [(0, "w " * 20_000, "a"), *((i, "w " * 50, "a") for i in range(1, 201)), (201, "w " * 10_000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).cache()
    for seed in range(4):
        got = mixing.mixed_sizes(docs, lambda sources: [1, 3], seed=seed).filter("source_size = 30000")
        target, taken = got.agg(F.max("target"), F.sum("taken")).first()
        assert target == 10_000 and taken == 10_000


def test_flow_prefers_documents_not_yet_repeated():
    taken = mixing.route({'["a"]': 10, '["a","b"]': 10, '["b"]': 10}, {"a": 15, "b": 15}, 3)
    assert taken == {'["a"]': 10, '["a","b"]': 10, '["b"]': 10}


def test_tokens_equal_the_library(docs, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    want = [library.encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    got = bpe.encoded(docs, file).collect()
    assert sorted((r["ids"], r["decoded"]) for r in got) == sorted((i, library.decode(i, skip_special_tokens=False)) for i in want)


def test_tree_concatenation_equals_one_pass():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as f:
        encoder = bpe.WordEncoder(f.read(), leaf=16)
    rng = random.Random(2)
    for letters in ("ab", "the ringation", "aé日𝒳é'", "s'tre0123!?<|endoftext|>"):
        for _ in range(100):
            text = "".join(rng.choice(letters) for _ in range(rng.randrange(300)))
            assert np.frombuffer(encoder.encode(text.encode())[0], np.int32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_section_tokens_add_up(docs, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    got = token_counts.count_tokens(docs, file, least=50).agg(F.sum("n_tokens"), F.sum("n_chars")).first()
    assert tuple(got) == (sum(len(library.encode(r[1] or "").ids) for r in rows), sum(len(r[1] or "") for r in rows))


def test_tokens_of_each_section(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["é 🙂\nab cd\n\n x" * 9, "日本\n" * 30, "\n\n\n", "<|endoftext|>\nab"]
    library = Tokenizer.from_file(file)
    library.encode_special_tokens = True
    want = []
    for i, text in enumerate(texts):
        tokens = [library.id_to_token(t) for t in library.encode(text).ids]
        starts = np.cumsum([0, *map(len, tokens)])[:-1]  # a token's characters are its bytes
        cuts = token_counts.section_starts(text, 5)
        byte_cuts = [len(text[:c].encode()) for c in cuts] + [len(text.encode())]
        want += [(i, n, int(((starts >= a) & (starts < b)).sum())) for n, (a, b) in enumerate(zip(byte_cuts, byte_cuts[1:]))]
    got = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file, least=5)
    assert sorted(map(tuple, got.select("doc_id", "section", "n_tokens").collect())) == want


def test_licenses(docs, nothing):
    got = {r["doc_id"]: r for r in licenses.label_documents(docs).collect()}
    found = got[49]
    assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"], found["base_labels"]) == (7, 2, 0, 4, "cc-by-nc,mit")
    assert got[40]["n_words"] == 0 and got[40]["labels"] == "" and licenses.label_documents(nothing).count() == 0


def test_licence_places_and_scores_by_brute_force(docs, rows):
    got = {(r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["score"] > 0) for r in licenses.label_documents(docs).collect()}
    want = set()
    for doc_id, text, *_ in rows:
        words = re.findall("[^\\x00-\\x2f\\x3a-\\x60\\x7b-\\x7f]+", (text or "").lower())
        places = [i for phrase in map(str.split, licenses.PHRASES) for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
        want.add((doc_id, len(words), len(places), min(places, default=None), max(places, default=None), bool(places)))
    assert got == want


def test_related_gnu_licences_are_told_apart(spark):
    notice = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
    texts = [notice.format(kind) for kind in ("", "Lesser ", "Affero ")]
    assert [labels for labels, *_ in labels_of(spark, texts)] == ["gpl", "lgpl", "agpl"]


def labels_of(spark, texts: list[str]) -> list[tuple]:
    found = licenses.label_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return [(r["labels"], r["n_base"], r["base_labels"]) for r in found.orderBy("doc_id").collect()]


def test_names_of_licenses_count_as_labels_only(spark):
    assert labels_of(spark, ["This work is licensed under the GNU General Public License, version 3.", "A general public license of GNU"]) == [
        ("gpl", 0, ""), ("", 0, "")]


def test_the_word_that_differs_tells_similar_licenses_apart(spark):
    notice = "filler words here. This work is licensed under a Creative Commons Attribution{} License"
    got = labels_of(spark, [notice.format(kind) for kind in ("", "-ShareAlike", " Sharealike", "-NonCommercial", " noncommercial 4.0 International")])
    assert [g[0] for g in got] == ["", "cc-by-sa", "cc-by-sa", "cc-by-nc", "cc-by-nc"]


def test_near_copies_equal_brute_force(docs, rows, nothing):
    def sets(text):
        w = (text or "").split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    got = {r["doc_id"]: r["class_id"] for r in near_copies.near_copies(docs).collect()}
    for i, a, *_ in rows:
        for j, b, *_ in rows:
            both, either = len(sets(a) & sets(b)), len(sets(a) | sets(b))
            if i != j and either:
                assert (got[i] == got[j]) == (both / either >= 0.8), (i, j)
    assert near_copies.near_copies(nothing).count() == 0


def test_near_copies_count_every_link(spark, monkeypatch):
    # A large class whose texts all differ in a few words, so that some of its pairs are links and some are not.
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 50)
    rng = random.Random(8)
    base = [rng.choice(WORDS) for _ in range(200)]
    texts = []
    for i in range(150):
        changed = list(base)
        for at in rng.sample(range(200), rng.randrange(5)):
            changed[at] = f"new{i}"
        texts.append(" ".join(changed))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(196)} for t in texts]
    want = {i: sum(i != j and len(a & b) / len(a | b) >= 0.8 for j, b in enumerate(sets)) for i, a in enumerate(sets)}
    got = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_links"] for r in got} == want and len(set(want.values())) > 2


def test_archives_round_trip(spark):
    page = "<p>" + "made up " * 30
    pages = [(3, "u", page), (1, "u\r\nX: y", page), (2, None, page), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", page)]
    got = warc.archived(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)).collect()
    assert {(r["page_id"], r["record_type"], r["refers_to"]) for r in got} == {
        (1, "response", None), (2, "revisit", 1), (3, "revisit", 1), (None, "revisit", 1), (4, "response", None), (5, "response", None), (6, "response", None)}
    assert all(r["payload"].decode() == (dict((p[0], p[2]) for p in pages)[r["page_id"]] or "") for r in got if r["record_type"] == "response")


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(size=4).tolist()) for i in range(60)] + [(60 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(20)]
    odd = [(90, None), (91, [0.0] * 4), (92, [float("nan"), 1.0, 1.0, 1.0]), (93, [None, 1.0, 1.0, 1.0]), (None, [1.0] * 4), (94, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    want = []
    for q in (0, 20, 40, 60):
        near = sorted((float(np.linalg.norm(np.subtract(v, vectors[q][1]))), i) for i, v in vectors if i != q)[:5]
        want += [(q, rank, i) for rank, (_, i) in enumerate(near, 1)]
    assert [tuple(r)[:3] for r in got] == want


def test_graph_search_finds_nearly_all_neighbours(spark):
    # Stretches of 32 among 2,000 vectors leave most neighbours to the rounds and the search.
    vectors = np.random.default_rng(5).normal(size=(2000, 16))
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, near string")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, stretch=32).collect()
    found = {(r["query_id"], r["vec_id"]) for r in got}
    want = {(q, int(i)) for q in range(0, 2000, 50) for i in np.argsort(np.linalg.norm(vectors - vectors[q], axis=1))[1:11]}
    assert len(got) == 400 and len(found & want) >= 0.95 * len(want)


def test_no_vectors_and_one_vector_have_no_neighbours(spark):
    for rows in ([], [(20, [1.0, 2.0])], [(20, None)]):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        assert neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).count() == 0


def test_search_goes_on_while_it_finds_closer_vectors(spark):
    # Each vector is linked to the next one only, so the search has to walk along the whole line.
    nodes = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(9)], "node long, embedding array<double>")
    graph = spark.createDataFrame([(i, i + 1, 1.0) for i in range(8)], "node long, near long, distance double")
    found = neighbours.search(nodes.filter("node = 0").select("node"), graph, nodes)
    assert sorted(r["near"] for r in found.collect()) == list(range(1, 9))


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(5)
    texts = [(i, " ".join(rng.choice(WORDS) for _ in range(30)) + (f" grumf{rng.choice('abc')} scum" if i % 4 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*texts, (600, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts], "doc_id long, toxic int")
    got = [r for r in toxicity.scored(docs, labels).collect() if r["held_out"] and r["doc_id"] < 600]
    assert got and all(r["predicted"] == (r["doc_id"] % 4 == 0) for r in got)
    assert toxicity.drop_toxic(docs, labels.filter("false")).count() == 601
