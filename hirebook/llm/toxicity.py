"""Score texts for toxicity with weak supervision.

Many simple voters look at a text: a word of a lexicon, or a pattern (a word, or the first
letters of a word) that labelled examples show to be telling. A generative label model
takes only their votes and estimates by expectation-maximisation how often each voter
fires on toxic and on clean texts, and which voters merely repeat each other; correlated
voters share their say. Its posterior labels then train a linear classifier over the
patterns, which scores every text.

The voters are chosen, and both models fitted, on at most ``sample`` labelled documents;
scoring covers every whole text. A null or empty text gets the classifier's base score.
Labels that are null or contradict each other count as toxic if any says so. Without any
labelled toxic text the score is 0 everywhere.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

# Common English insults.
LEXICON = ("idiot", "moron", "stupid", "scum", "loser", "trash", "pathetic", "worthless", "disgusting", "clown")
EDGES = " \t\n\r\x0b\x0c.,;:!?\"'()[]*$%&#-"
PREFIXES = (4, 5, 6)


def patterns_of(word: str) -> list[str]:
    """The word itself and its first letters."""
    word = word.strip(EDGES)
    return [f"={word}", *(word[:n] for n in PREFIXES if len(word) > n)] if word else []


def patterns_in(text: str | None) -> set[str]:
    return {p for word in set((text or "").lower().split()) for p in patterns_of(word)}


def pattern_counts(examples: DataFrame, least: int) -> dict[str, tuple[int, int]]:
    """Toxic and clean examples that hold each pattern, for patterns in at least ``least`` toxic ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = defaultdict(int), defaultdict(int)
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                side = toxic if label else clean
                for p in patterns_in(text):
                    side[p] += 1
        names = list(toxic.keys() | clean.keys())
        yield pa.record_batch({"pattern": pa.array(names, pa.string()), "toxic": pa.array([toxic[n] for n in names], pa.int64()),
                               "clean": pa.array([clean[n] for n in names], pa.int64())})

    sums = examples.mapInArrow(count, "pattern string, toxic long, clean long").groupBy("pattern").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return {r["pattern"]: (r["toxic"], r["clean"]) for r in sums.filter(F.col("toxic") >= least).filter("toxic > clean").collect()}


def choose_voters(counts: dict[str, tuple[int, int]], lexicon: tuple[str, ...], most: int) -> list[str]:
    """The lexicon, and the shortest patterns that are nearly always right, the most frequent first."""
    right = {p: t for p, (t, c) in counts.items() if (t + 0.5) / (t + c + 1) > 0.9}
    shortest = [p for p in right if not any(p.removeprefix("=")[:n] in right for n in PREFIXES if n < len(p))]
    return list(dict.fromkeys([f"={w}" for w in lexicon] + sorted(shortest, key=lambda p: (-right[p], p))))[:most]


def fires(examples: DataFrame, voters: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Example and voter numbers of all votes, and the number of examples."""
    number = {v: i for i, v in enumerate(voters)}

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"votes": pa.array([sorted(number[p] for p in patterns_in(t) & number.keys())
                                                      for t in batch.column("text").to_pylist()], pa.list_(pa.int32()))})

    rows = [r["votes"] for r in examples.mapInArrow(vote, "votes array<int>").collect()]
    return np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.array([v for r in rows for v in r], np.int64), len(rows)


def label_model(rows: np.ndarray, votes: np.ndarray, n: int, seen: np.ndarray, totals: tuple[int, int],
                rounds: int = 25) -> np.ndarray:
    """Posterior probability that each example is toxic, from the votes.

    ``seen`` has the labelled toxic and clean texts on which each voter fired, and
    ``totals`` all labelled toxic and clean texts: what is known of the voters' accuracies
    before their votes are compared with each other. A silent voter abstains; only a text
    on which no voter fires counts as a sign of a clean text.
    """
    m, balance = len(seen), totals[0] / sum(totals)
    silent = np.bincount(rows, minlength=n) == 0
    posterior = np.where(silent, 0.01, 0.9)
    fired = np.bincount(votes, minlength=m)
    pairs = pd.DataFrame({"row": rows, "a": votes}).merge(pd.DataFrame({"row": rows, "b": votes}), on="row")
    for _ in range(rounds):
        toxic = posterior.sum()
        on_toxic = np.bincount(votes, posterior[rows], minlength=m)
        hit = np.clip((on_toxic + seen[:, 0] + 0.1) / (toxic + totals[0] + 1), 1e-6, 0.99)
        false = np.clip((fired - on_toxic + seen[:, 1] + 0.1) / (n - toxic + totals[1] + 1), 1e-6, 0.99)
        # Correlation of two voters among toxic examples: what they fire together beyond chance.
        together = np.zeros((m, m))
        np.add.at(together, (pairs["a"].to_numpy(), pairs["b"].to_numpy()), posterior[pairs["row"].to_numpy()])
        spread = np.sqrt(hit * (1 - hit))
        correlation = np.clip((together / (toxic + 1) - np.outer(hit, hit)) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(correlation, 1)
        share = 1 / np.where(correlation > 0.5, correlation, 0).sum(axis=1)
        quiet = np.log((posterior[silent].sum() + 1) / (toxic + 2)) - np.log((silent.sum() - posterior[silent].sum() + 1) / (n - toxic + 2))
        logit = np.log(balance / (1 - balance)) + quiet * silent + np.bincount(rows, (share * np.log(hit / false))[votes], minlength=n)
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def fit_linear(rows: np.ndarray, patterns: np.ndarray, n: int, m: int, labels: np.ndarray, penalty: float = 1e-5,
               steps: int = 400) -> tuple[float, np.ndarray]:
    """Base and pattern weights of a logistic regression on soft labels (adaptive gradient steps)."""
    at, mean, square = np.zeros(m + 1), np.zeros(m + 1), np.zeros(m + 1)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(at[m] + np.bincount(rows, at[patterns], minlength=n), -30, 30))) - labels
        slope = np.append(np.bincount(patterns, error[rows], minlength=m), error.sum()) / n + penalty * at
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        at -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return at[m], at[:m]


@dataclass
class Classifier:
    """A linear model over patterns: a text's score is the logistic of base plus weights."""

    base: float
    weights: dict[str, float]

    def score(self, text: Column) -> Column:
        base, weights = self.base, self.weights

        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known: dict[str, frozenset[str]] = {}
            none = frozenset()

            def telling(word: str) -> frozenset[str]:
                if len(known) >= 50_000:
                    known.clear()
                found = known[word] = frozenset(p for p in patterns_of(word) if p in weights) or none
                return found

            for texts in batches:
                logits = []
                for text in texts:  # one text at a time becomes a Python string
                    held = {known[w] if w in known else telling(w) for w in (text.as_py() or "").lower().split()}
                    logits.append(base + sum(weights[p] for p in sorted(frozenset().union(*held))))
                yield pa.array(1 / (1 + np.exp(-np.clip(np.array(logits, float), -500, 500))))

        return scores(text)


def held_out() -> Column:
    """A fifth of the documents, by id, from which nothing is ever learned."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000, voters: int = 400, features: int = 4_000,
          lexicon: tuple[str, ...] = LEXICON) -> Classifier:
    """Fit the label model and the classifier on labelled documents that are not held out."""
    chosen = labels.filter(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # At most ``sample`` ids, so the documents stay where they are.
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").cache()
    try:
        counts = pattern_counts(examples, least=3)
        if not counts:
            return Classifier(-30.0, {})
        names = choose_voters(counts, lexicon, voters)
        rows, votes, n = fires(examples, names)
        toxic = examples.filter("toxic > 0").count()
        seen = np.array([counts.get(v, (0, 0)) for v in names], float)
        posterior = label_model(rows, votes, n, seen, (toxic, max(1, n - toxic)))
        names = sorted(counts, key=lambda p: (counts[p][1] - counts[p][0], p))[:features]
        rows, held, n = fires(examples, names)
        base, weights = fit_linear(rows, held, n, len(names), posterior)
    finally:
        examples.unpersist()
    return Classifier(float(base), {p: float(w) for p, w in zip(names, weights)})


def scored(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """doc_id, whether the document is held out, its score and the predicted label."""
    model = train(docs, labels, **options)
    return docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that are not predicted to be toxic, with all their columns."""
    model = train(docs, labels, **options)
    rows = docs.select(F.struct("*").alias("_row"), model.score(F.col("text")).alias("_score"))
    return rows.filter(F.col("_score") < 0.5).select("_row.*")
