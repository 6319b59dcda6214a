"""Language identification: sparse multinomial logistic regression on character n-grams.

Letters are folded to lower case, everything else to single spaces, and runs of
one to three characters are hashed into buckets weighted by TF-IDF. Document
frequencies cover every training document; the weights are learned with
follow-the-regularised-leader and elastic-net penalties, which leaves most of
them zero, on a bounded sample. A temperature fitted on a held-back share of the
sample turns the scores into calibrated probabilities.

A text that is null or has no letter is ``und`` with a score of 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meetpulse.llm.common import give_back_memory, texts

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
UNDETERMINED = "und"
_SPACE = 32
_MIX = np.uint32(2654435761)


@cache
def _folding() -> np.ndarray:
    """Code point -> its lower-case letter, or a space for what isn't a letter."""
    fold = np.full(0x110000, _SPACE, dtype=np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()
            fold[code] = ord(lower) if len(lower) == 1 else code
    return fold


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Buckets of the text's character n-grams and their counts; None without a letter."""
    codes = _folding()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]
    if not len(codes):
        return None
    blank = codes == _SPACE
    if blank.all():
        return None
    codes = np.concatenate(([_SPACE], codes[~(blank & np.roll(blank, 1))], [_SPACE])).astype(np.uint32)
    grams = [codes * _MIX]
    for _ in range(2):
        longer = (grams[-1][:-1] ^ codes[len(codes) - len(grams[-1]) + 1:]) * _MIX
        grams.append(longer)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for gram in grams:
        counts += np.bincount(gram >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    buckets = counts.nonzero()[0]
    return buckets, counts[buckets]


@dataclass
class LanguageModel:
    """Learned state: one weight column per language over the hashed n-grams."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, grams: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        buckets, counts = grams
        values = (1 + np.log(counts)) * self.idf[buckets]
        return buckets, values / max(float(np.sqrt(values @ values)), 1e-9)

    def logits(self, features: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        buckets, values = features
        return values @ self.weights[buckets]

    def predict(self, text: str) -> tuple[str, float]:
        grams = ngram_counts(text)
        if grams is None or not self.languages:
            return UNDETERMINED, 0.0
        shares = _softmax(self.logits(self.features(grams)) / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    shares = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shares / shares.sum(axis=-1, keepdims=True)


def _document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """Documents that hold each bucket, over all rows; one partial count per task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for value in texts(batch.column(0)):
                grams = ngram_counts(value)
                if grams:
                    found[grams[0]] += 1
                    total += 1
        held = found.nonzero()[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(held, -1)), pa.array(np.append(found[held], total))],
            names=["bucket", "n"])
        give_back_memory()

    rows = (docs.select(text).mapInArrow(count, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # at most BUCKETS + 1 rows
    frequencies, total = np.zeros(BUCKETS), 0
    for bucket, n in rows:
        if bucket < 0:
            total = n
        else:
            frequencies[bucket] = n
    return frequencies, total


def _grams(column: pa.Array) -> pa.Array:
    """The n-gram counts of each text: ``BUCKETS`` numbers at most, however long it is."""
    rows = [grams and {"buckets": grams[0], "counts": grams[1]}
            for grams in map(ngram_counts, texts(column))]
    give_back_memory()
    return pa.array(rows, pa.struct([("buckets", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))


def _sample_by_language(labelled: DataFrame, text: str, lang: str, most: int,
                        least: int) -> DataFrame:
    """About ``most`` rows, shared out as the languages are, but ``least`` of each at least.

    The pick is random but the same in each run. Copies of a text count once.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"),
                           F.xxhash64(text).alias("hash"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("hash")).collect()  # a row a language
    total = sum(n for _, n in sizes)
    quotas = [(name, quota := max(least, round(most * n / total)),
               int(min(1.0, 1.2 * quota / n) * (1 << 30)) + 1) for name, n in sizes]
    limits = labelled.sparkSession.createDataFrame(quotas, "lang string, quota bigint, share bigint")
    picked = (rows.join(F.broadcast(limits), "lang")
              .where(F.pmod("hash", F.lit(1 << 30)) < F.col("share")).distinct())
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text"))
    return (picked.withColumn("place", place).where(F.col("place") <= F.col("quota"))
            .orderBy("hash", "text", "lang").select("text", "lang"))


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang",
                         max_sample: int = 4000, alpha: float = 0.5, beta: float = 1.0,
                         l1: float = 0.02, l2: float = 0.02, epochs: int = 2,
                         min_per_language: int = 100) -> LanguageModel:
    """Learn from the rows with a language; ``max_sample`` bounds the rows that fit the weights.

    Rare languages have ``min_per_language`` rows beyond that bound, or all they have.
    A table without labelled text gives a model that answers ``und``.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(text, lang)
    frequencies, total = _document_frequencies(labelled, text)
    if not total:
        return LanguageModel([], frequencies, np.zeros((BUCKETS, 0)))
    idf = np.log((1 + total) / (1 + frequencies)) + 1
    sample = (_sample_by_language(labelled, text, lang, max_sample, min_per_language)
              .select(F.arrow_udf(_grams, "struct<buckets:array<int>,counts:array<int>>")("text")
                      .alias("grams"), "lang").collect())
    languages = sorted({row.lang for row in sample})
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))))
    rows = [(model.features(tuple(map(np.array, row.grams))), languages.index(row.lang))
            for row in sample if row.grams]
    held_back = rows[::5] if len(rows) >= 50 else []
    fitted = [r for i, r in enumerate(rows) if i % 5] if held_back else rows
    model.weights = _ftrl(fitted, len(languages), alpha, beta, l1, l2, epochs)
    if held_back:
        model.temperature = _temperature(model, held_back)
    return model


def _ftrl(rows: list, classes: int, alpha: float, beta: float, l1: float, l2: float,
          epochs: int) -> np.ndarray:
    """Follow the regularised leader, with a learning rate of its own for each weight."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(epochs):
        for (buckets, values), label in rows:
            weights = leader(z[buckets], n[buckets])
            error = _softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            squares = n[buckets] + gradient ** 2
            z[buckets] += gradient - (np.sqrt(squares) - np.sqrt(n[buckets])) / alpha * weights
            n[buckets] = squares
    return leader(z, n)


def _temperature(model: LanguageModel, rows: list) -> float:
    """The divisor of the logits with the least log loss on rows not used for the weights."""
    logits = np.array([model.logits(f) for f, _ in rows])
    labels = np.array([label for _, label in rows])

    def loss(temperature: float) -> float:
        shares = _softmax(logits / temperature)[np.arange(len(labels)), labels]
        return -float(np.log(np.maximum(shares, 1e-12)).mean())

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def identify_language(text: str | Column, model: LanguageModel) -> Column:
    """A struct column ``(lang, score)`` for each text."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        found = [model.predict(value) for value in texts(column)]
        give_back_memory()
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()),
             pa.array([f[1] for f in found], pa.float64())], names=["lang", "score"])

    return predict(text)
