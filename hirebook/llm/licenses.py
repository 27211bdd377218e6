"""Find licence phrases and licence texts inside documents by diagonal voting.

Every run of three words of a document is looked up among the runs of the templates. A
hit at word p of the document and word q of a template votes for the diagonal p - q: where
the template would start. Votes are summed by diagonal, neighbouring diagonals (a word
more or less in between) are merged into one span, and a span counts when enough of the
template's runs are in it. Where licences differ in one word only, the span must hold that
word. Hits compare the words themselves, so a phrase whose every run
is on one diagonal stands there word for word.

The templates are a parameter and small; they are broadcast. Documents are read once and
only hits are shuffled, summed in each task first, so neither long documents nor a phrase
that many documents hold collects anywhere.

Null texts count as empty. A document without a find has 0 places, no labels and score 0.
Repeated rows are counted one by one. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from hirebook.llm.common import row_number_id, text_or_empty

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = 3

# Phrases that must stand word for word, and the licence each names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Names of licences. They must stand word for word too, but count as labels only.
NAMES = {
    "the mit license": "mit",
    "the apache license": "apache-2",
    "the bsd license": "bsd",
    "clause bsd license": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution 4 0": "cc-by",
    "cc by 4 0": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
}

# Opening passages of well-known licence texts, found with small changes too.
TEXTS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution noncommercial license": "cc-by-nc",
    "this work is licensed under a creative commons attribution sharealike license": "cc-by-sa",
}

# Texts that differ in little more than one word: what a span, written without spaces, must hold for this label.
TELLING = {"cc-by-nc": "noncommercial", "cc-by-sa": "sharealike", "gpl": "gnugeneral", "lgpl": "gnulesser", "agpl": "gnuaffero"}
SLACK = 4


def words(text: Column) -> Column:
    """The words of a text in order, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def template_runs(spark: SparkSession, phrases: dict[str, str], names: dict[str, str], texts: dict[str, str]) -> DataFrame:
    """One row for each run of three words of each template."""
    rows = []
    kinds = [(*t, True, True) for t in phrases.items()] + [(*t, False, True) for t in names.items()] + [(*t, False, False) for t in texts.items()]
    for number, (text, label, base, exact) in enumerate(kinds):
        w = text.split()
        if len(w) < RUN:
            raise ValueError(f"a template needs {RUN} words: {text}")
        rows += [(number, label, base, exact, len(w) - RUN + 1, at, len(w), None if exact else TELLING.get(label), *w[at:at + RUN]) for at in range(len(w) - RUN + 1)]
    table = spark.createDataFrame(rows, "template int, label string, base boolean, exact boolean, runs int, at int, length int, telling string, t0 string, t1 string, t2 string")
    return table.withColumn("key", F.xxhash64("t0", "t1", "t2"))


def hits(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Runs that a document shares with a template, and one row for each document in any case."""
    split = docs.select(row_number_id().alias("row"), "doc_id", words(text_or_empty()).alias("words"))
    split = split.select("row", "doc_id", "words", F.size("words").cast("long").alias("n_words"))
    run = split.select("row", "doc_id", "n_words", "words", F.posexplode_outer("words").alias("place", "w0")).select(
        "row", "doc_id", "n_words", "words", "place", "w0", F.get("words", F.col("place") + 1).alias("w1"),
        F.get("words", F.col("place") + 2).alias("w2"))
    same = (F.xxhash64("w0", "w1", "w2") == F.col("key")) & (F.col("w0") == F.col("t0")) & (F.col("w1") == F.col("t1")) & (F.col("w2") == F.col("t2"))
    found = run.join(F.broadcast(templates), same, "left")
    # The words where the template would stand, a few more on both sides; "share alike" is "sharealike" too.
    start = F.greatest(F.col("place") - F.col("at") - SLACK, F.lit(0))
    around = F.array_join(F.slice("words", start + 1, F.col("place") - F.col("at") + F.col("length") + SLACK - start), "")
    told = F.when(F.col("telling").isNotNull(), F.contains(around, F.col("telling"))).otherwise(True)
    return found.filter(F.col("template").isNotNull() | (F.coalesce("place", F.lit(0)) == 0)).select(
        "row", "doc_id", "n_words", "template", "label", "base", "exact", "runs", "at", F.col("place").cast("long").alias("place"), told.alias("told"))


def spans(found: DataFrame, slack: int = SLACK, share: float = 0.6) -> DataFrame:
    """Places of templates: where each starts, how much of it is there, and its label."""
    diagonals = found.groupBy("row", "doc_id", "n_words", "template", "label", "base", "exact", "runs",
                              (F.col("place") - F.col("at")).alias("start")).agg(F.count("template").alias("votes"), F.max("told").alias("told"))
    in_order = Window.partitionBy("row", "template").orderBy("start")
    apart = F.col("exact") | (F.col("start") - F.lag("start").over(in_order) > slack)
    merged = diagonals.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(in_order))
    whole = merged.groupBy("row", "doc_id", "n_words", "template", "label", "base", "exact", "runs", "span").agg(
        F.min("start").alias("start"), F.sum("votes").alias("votes"), F.max("told").alias("told"))
    cover = F.when(F.col("template").isNotNull(), F.least(F.col("votes") / F.col("runs"), F.lit(1.0)))
    return whole.withColumn("cover", F.when(F.col("told") & (cover >= F.when(F.col("exact"), 1.0).otherwise(share)), cover))


def label_documents(docs: DataFrame, phrases: dict[str, str] = PHRASES, texts: dict[str, str] = TEXTS,
                    names: dict[str, str] = NAMES) -> DataFrame:
    """One row for each document: places of the phrases, labels of phrases, names and texts, and a score."""
    found = spans(hits(docs, template_runs(docs.sparkSession, phrases, names, texts)))
    here = F.col("cover").isNotNull()
    phrase = here & F.col("base")

    def joined(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return found.groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(phrase, 1)).alias("n_base"), F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"), joined(phrase).alias("base_labels"),
        joined(here).alias("labels"), F.coalesce(F.max("cover"), F.lit(0.0)).alias("score")).drop("row")
