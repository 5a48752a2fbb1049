"""A document quality classifier trained on weak labels.

Heuristic labellers vote good, bad or nothing on every document. Their votes
overlap and err, so expectation-maximisation estimates how each labeller votes
on good and on bad documents, from the counts of vote patterns over the whole
corpus. Known labels, where there are any, are the votes of one more labeller
that hardly errs; they show which of the others do. The posterior of each
pattern then labels a bounded sample of documents, which trains a linear scorer
over hashed words and traits. The scorer judges every document.

No list of insults covers every language. Where some documents are known to be
toxic or clean, the abuse labeller also looks for words that set them apart.

Defined results: a null text counts as empty and is bad. Repeated rows are
judged alike. With an empty corpus the scorer keeps its starting weights and
there is nothing to judge.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from taxonomist.llm.shingles import word_hashes
from taxonomist.llm.text import LOWER, UPPER
from taxonomist.session import ship_package

BAD, GOOD, NONE = 0, 1, 2
WORD_BUCKETS, TRAIT_BUCKETS = 1 << 16, 64
TRAINING_DOCS = 6_000
LABELLED_DOCS = 50_000
#: The starting beliefs count as this many votes, and a document without a known label as this share of one with it.
PRIOR_VOTES, UNLABELLED_WEIGHT = 100.0, 0.1
EM_STEPS, FIT_STEPS, LEARNING_RATE, DECAY = 100, 150, 0.5, 1e-4

#: Insults that mark a text as abusive when they make up a share of its words: English, German, French, Spanish.
ABUSIVE_WORDS = (
    "clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless",
    "abschaum", "dummkopf", "ekelhaft", "erbärmlich", "idioten", "trottel", "versager", "wertlos",
    "crétin", "dégoûtant", "idiote", "imbécile", "minable", "pathétique", "stupide",
    "asqueroso", "escoria", "estúpido", "idiota", "imbécil", "patético", "perdedor")
_ABUSIVE = re.compile(rb"(?<![a-z])(?:" + "|".join(ABUSIVE_WORDS).encode() + rb")(?![a-z])", re.IGNORECASE)

#: Learned words stand in this many toxic texts, and are this many times as frequent there as in clean ones.
MIN_TOXIC_TEXTS, MIN_TOXIC_RATIO = 3, 10
#: A text is abusive when listed words, or two different learned ones, make up this share of all its words.
MIN_ABUSIVE_SHARE = 0.003
_LETTERS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def _share(value: float, bad_from: float, good_to: float) -> int:
    return BAD if value >= bad_from else GOOD if value <= good_to else NONE


def toxic_words(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                labelled_docs: int = LABELLED_DOCS) -> frozenset[bytes]:
    """Words, as runs of letters, typical of documents labelled toxic (``labels``: id, ``toxic`` 0 or 1).

    At most ``labelled_docs`` labels are used, chosen by a hash of the id.
    Equal texts count once, as toxic if any is labelled so.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col("toxic").isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("id"), "id").limit(labelled_docs))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
             .join(F.broadcast(known), "id").groupBy("text").agg(F.max("toxic").alias("toxic")))
    letters = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(r"[a-z\x{80}-\x{10FFFF}]+"), 0)
    counts = (texts.select("toxic", F.explode(F.array_distinct(letters)).alias("word"))
              .groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("in_toxic"), F.count_if(F.col("toxic") == 0).alias("in_clean"))
              .where(F.col("in_toxic") >= MIN_TOXIC_TEXTS))
    sizes = texts.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).first()
    typical = F.col("in_toxic") * sizes["clean"] >= MIN_TOXIC_RATIO * (F.col("in_clean") + 1) * sizes["toxic"]
    return frozenset(row["word"].encode() for row in counts.where(typical).select("word").collect())


def _is_abusive(text: bytes, learned: frozenset[bytes]) -> bool:
    listed = len(_ABUSIVE.findall(text))
    if not listed and not learned:
        return False
    words = text.translate(_LETTERS).split()
    if listed and listed >= MIN_ABUSIVE_SHARE * len(words):
        return True
    return len(learned.intersection(words)) > 1 and sum(w in learned for w in words) >= MIN_ABUSIVE_SHARE * len(words)


def votes(text: bytes, learned: frozenset[bytes] = frozenset()) -> tuple[int, ...]:
    """One vote of each labeller: symbols, shouting, separators, length, repeated lines, repeated words, abuse."""
    chars = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    count = lambda symbols: int(chars[list(symbols)].sum())
    words = text.split()
    n = len(words)
    if not n:
        return (NONE, NONE, NONE, BAD, NONE, NONE, NONE)
    upper, lower = int(chars[65:91].sum()), int(chars[97:123].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        _share(count(b"#*$%&<>") / n, 0.5, 0.05),
        _share(max(upper / max(upper + lower, 1), count(b"!?") / n), 0.5, 0.2),
        _share(count(b"|") / n, 0.2, 0.0),
        BAD if n < 10 else GOOD if n >= 50 else NONE,
        _share(1 - len(set(lines)) / len(lines), 0.3, 0.0) if len(lines) > 3 else NONE,
        _share(sum(map(eq, words, words[1:])) / n, 0.2, 0.02),
        BAD if _is_abusive(text, learned) else GOOD,
    )


@dataclass(frozen=True)
class LabelModel:
    """What the votes say: each pattern's probability of a good document, and how often each labeller votes bad."""

    belief: dict[tuple[int, ...], float]
    bad_votes_on_good: list[float]
    bad_votes_on_bad: list[float]


def estimate(patterns: dict[tuple[int, ...], int]) -> LabelModel:
    """Expectation-maximisation over vote patterns and their counts; the last vote is the known label, if any.

    A labeller looks for one defect: a bad vote is usually right, while most bad
    documents pass most labellers. The starting beliefs say so. They count as
    ``PRIOR_VOTES``, so a labeller whose bad votes fall on documents known to be
    good is overruled. Defects seldom meet in one document, so without known
    labels no vote could confirm another; then the starting beliefs weigh as
    much as the corpus. Missing votes say nothing.
    """
    if not patterns:
        return LabelModel({}, [], [])
    table = np.array(list(patterns))
    weight = np.array(list(patterns.values()), float)
    known = table[:, -1]
    labelled = bool((known != NONE).any())
    prior = PRIOR_VOTES if labelled else weight.sum()
    weight[known == NONE] *= UNLABELLED_WEIGHT if labelled else 1.0
    start = {1: [0.001] * (table.shape[1] - 1) + [0.001], -1: [0.3] * (table.shape[1] - 1) + [0.999]}
    good = np.where(known == NONE, ~(table[:, :-1] == BAD).any(axis=1), known == GOOD) * 0.9 + 0.05
    for _ in range(EM_STEPS):
        odds, rates = np.zeros(len(table)), {}
        for label, belief in ((1, good), (-1, 1 - good)):
            mass, rates[label] = weight * belief, []
            odds += label * np.log(mass.sum() + PRIOR_VOTES) if labelled else 0.0  # else a rare defect would seem an error
            for i, (vote, bad) in enumerate(zip(table.T, start[label])):
                firm = prior * (100 if i == table.shape[1] - 1 else 1)
                seen = np.bincount(vote, mass, 3)[:NONE] + firm * np.array([bad, 1 - bad])
                odds += label * np.append(np.log(seen / seen.sum()), 0.0)[vote]
                rates[label].append(float(seen[BAD] / seen.sum()))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return LabelModel(dict(zip(patterns, good.tolist())), rates[1], rates[-1])


def features(text: bytes, learned: frozenset[bytes] = frozenset()) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features and values: words share one unit of length, traits count in full."""
    words = (word_hashes(text) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    traits = np.array([WORD_BUCKETS + 3 * i + v for i, v in enumerate(votes(text, learned))])
    return (np.concatenate([words, traits]),
            np.concatenate([np.full(len(words), 1 / np.sqrt(max(len(words), 1))), np.ones(len(traits))]))


@dataclass(frozen=True)
class LinearScorer:
    weights: np.ndarray
    learned: frozenset[bytes] = frozenset()

    def score(self, text: bytes) -> float:
        """The probability that a text is good."""
        at, values = features(text, self.learned)
        return float(1 / (1 + np.exp(-np.clip(self.weights[at] @ values, -30, 30))))


def fit_linear(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by full gradient steps over (features, values) rows."""
    weights = np.zeros(WORD_BUCKETS + TRAIT_BUCKETS)
    if not rows:
        return weights
    at, values = np.concatenate([r[0] for r in rows]).astype(np.int32), np.concatenate([r[1] for r in rows])
    lengths = np.array([len(r[0]) for r in rows])
    starts = np.cumsum(lengths) - lengths
    for _ in range(FIT_STEPS):
        scores = np.add.reduceat(weights[at] * values, starts)
        miss = labels - 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
        weights += LEARNING_RATE * (np.bincount(at, values * np.repeat(miss / len(rows), lengths), len(weights)) - DECAY * weights)
    return weights


def known_quality(labels: DataFrame, id_col: str, limit: int) -> DataFrame:
    """(id, known) for at most ``limit`` labelled ids, chosen by a hash: bad if any row says bad or toxic."""
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    vote = F.when(bad, BAD).when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), GOOD)
    return (labels.select(F.col(id_col).alias("id"), vote.alias("known")).where("id is not null and known is not null")
            .groupBy("id").agg(F.min("known").alias("known")).orderBy(F.xxhash64("id"), "id").limit(limit))


def _count_patterns(texts: DataFrame, learned: frozenset[bytes]) -> dict[tuple[int, ...], int]:
    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [bytes((*votes(t.as_py() or b"", learned), known)) for t, known in
                     zip(batch.column(0).cast(pa.large_binary()), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["votes"])

    counted = texts.select("text", "known").mapInArrow(patterns, "votes binary").groupBy("votes").count()
    return {tuple(r["votes"]): r["count"] for r in counted.collect()}  # at most 3 ** 8 patterns


def _sample_features(sample: DataFrame, learned: frozenset[bytes]) -> list[Row]:
    """Votes and merged features of each sampled text: at most one value per bucket, however long the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, known in zip(batch.column(0).cast(pa.large_binary()), batch.column(1).to_pylist()):
                text = text.as_py() or b""
                at, values = features(text, learned)
                buckets, place = np.unique(at, return_inverse=True)
                rows.append((bytes((*votes(text, learned), known)), buckets.astype("<i4").tobytes(), np.bincount(place, values).tobytes()))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["votes", "at", "values"])

    return sample.select("text", "known").mapInArrow(run, "votes binary, at binary, values binary").collect()


def fit_scorer(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
               training_docs: int = TRAINING_DOCS) -> LinearScorer:
    """A scorer for these documents; ``labels`` (id, quality and toxic, each 0 or 1) are optional.

    Votes are counted over all documents, with at most ``LABELLED_DOCS`` known labels. At most
    ``training_docs`` documents, by a hash of the id, train the scorer."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("id"))
    learned = frozenset()
    if labels is None:
        texts = texts.withColumn("known", F.lit(NONE))
    else:
        learned = toxic_words(docs, labels, id_col, text_col)
        known = F.broadcast(known_quality(labels, id_col, LABELLED_DOCS))
        texts = texts.join(known, "id", "left").withColumn("known", F.coalesce("known", F.lit(NONE)))
    belief = estimate(_count_patterns(texts, learned)).belief
    chosen = texts.select("id").orderBy(F.xxhash64("id"), "id").limit(training_docs).distinct()
    sample = texts.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "id", "text").limit(training_docs)
    rows = _sample_features(sample, learned)
    made = [(np.frombuffer(r["at"], "<i4"), np.frombuffer(r["values"])) for r in rows]
    return LinearScorer(fit_linear(made, np.array([belief[tuple(r["votes"])] for r in rows])), learned)


def quality_score(scorer: LinearScorer, text: Column) -> Column:
    """The scorer's probability for each text of a column."""
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([scorer.score((t or "").encode()) for t in texts], dtype="float64")

    return F.pandas_udf(scored, "double")(text)
