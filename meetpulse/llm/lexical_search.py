"""Ranked lexical search with posting lists in blocks of similar documents.

A document's score for an item adds up, over the item's terms, the term's weight (rarer
terms weigh more) times a share that grows with its occurrences and shrinks with the
document's length. All arithmetic is in whole numbers, so scores don't depend on the order.

Tasks search a stretch of documents at a time. Documents are put in order by the sides on
which they lie of a few random planes, so similar ones are neighbours, and each term's
posting list is cut into blocks in this order. A block's summary has, for every term asked
for, the greatest share of any of its documents. A block is skipped only if an item's
score of the summary, which no document in it can exceed, is below the item's last hit so far.

Documents without an id are ignored. A null or empty text has no terms and is never found.
Rows of items with the same id are one item. Repeated documents are each ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from meetpulse.llm.common import raw_texts

#: Documents whose summary is kept together.
BLOCK_DOCS = 64
#: Shares, of documents times terms asked for, that a task holds at once.
HELD_SHARES = 1 << 22
#: Random planes that tell similar documents.
PLANES = 12
#: Items searched in one pass over the documents.
PASS_ITEMS = 2000

#: ASCII letters and digits, in lower case, and all other characters beyond ASCII make terms.
_TERMS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32
               for b in range(256))


class _Hashes(dict):
    """64-bit hashes of terms, each computed once."""

    def __missing__(self, term: bytes) -> int:
        value = self[term] = xxhash.xxh64_intdigest(term) - (1 << 63)
        return value


def count_terms(rows: DataFrame, row_id: str, text: str) -> DataFrame:
    """``id, length, terms, counts``: how often each text holds its terms, by their hashes."""
    kind = rows.schema[row_id].dataType

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            if len(hashes) > 1_000_000:
                hashes.clear()
            lengths, stops, terms, counts = [], [0], [], []
            for raw in raw_texts(batch.column(1)):
                found = Counter(raw.translate(_TERMS).split())
                terms.append(np.fromiter(map(hashes.__getitem__, found), np.int64, len(found)))
                counts.append(np.fromiter(found.values(), np.int64, len(found)))
                lengths.append(int(counts[-1].sum()))
                stops.append(stops[-1] + len(found))
            lists = [pa.ListArray.from_arrays(pa.array(stops, pa.int32()), np.concatenate(values))
                     if values else pa.array([], pa.list_(pa.int64())) for values in (terms, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), *lists],
                names=["id", "length", "terms", "counts"])

    return rows.select(row_id, text).mapInArrow(
        count, f"id {kind.simpleString()}, length bigint, terms array<bigint>, counts array<bigint>")


class Stretch:
    """The documents that a task searches at once, as shares of the terms asked for."""

    def __init__(self, ids: np.ndarray, shares: np.ndarray):
        planes = np.random.default_rng(0).choice([-1.0, 1.0], (shares.shape[1], PLANES))
        centred = shares @ planes
        sides = (centred > np.median(centred, axis=0)) @ (1 << np.arange(PLANES))
        order = np.argsort(sides, kind="stable")
        self.ids, self.shares = ids[order], shares[order]
        self.peaks = self.shares.max(axis=0)
        self.blocks: dict[int, np.ndarray] = {}

    @cached_property
    def lists(self) -> list[np.ndarray]:
        """For each term, the documents that hold it, similar ones side by side."""
        terms, docs = np.nonzero(self.shares.T)
        return np.split(docs, np.searchsorted(terms, np.arange(1, self.shares.shape[1])))

    def summaries(self, term: int) -> np.ndarray:
        """The greatest share of each term in each block of a term's list."""
        if term not in self.blocks:
            docs = self.lists[term]
            self.blocks[term] = np.maximum.reduceat(
                self.shares[docs], np.arange(0, len(docs), BLOCK_DOCS), axis=0)
        return self.blocks[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, hits: Hits) -> None:
        """Add the documents that may belong to an item's best ones."""
        most = weights * self.peaks[terms]
        order = np.argsort(-most, kind="stable")
        # A document first met in a later list has none of the terms before it.
        reach = np.cumsum(most[order][::-1])[::-1]
        unseen = np.ones(len(self.ids), bool)
        for at, term in enumerate(terms[order]):
            if reach[at] < hits.least:
                break
            docs = self.lists[term]
            if len(docs) > BLOCK_DOCS and hits.least > 1:
                open_blocks = self.summaries(term)[:, terms] @ weights >= hits.least
                docs = docs[np.repeat(open_blocks, BLOCK_DOCS)[:len(docs)]]
            docs = docs[unseen[docs]]
            if len(docs):
                unseen[docs] = False
                hits.add(self.ids[docs], self.shares[np.ix_(docs, terms)] @ weights)


class Hits:
    """An item's best documents so far; of equal scores the smaller ids."""

    def __init__(self, most: int):
        self.most, self.least = most, 1.0
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        likely = scores >= self.least
        ids = np.concatenate([self.ids, ids[likely]])
        scores = np.concatenate([self.scores, scores[likely]])
        best = np.lexsort((ids, -scores))[:self.most]
        self.ids, self.scores = ids[best], scores[best]
        if len(best) == self.most:
            self.least = max(self.scores[-1], 1.0)


def _search_pass(index: DataFrame, items: list, kind, n_docs: int, n_terms: int,
                 most: int) -> DataFrame:
    """The best documents of each task for each of some items ``(id, terms)``."""
    spark = index.sparkSession
    asked = np.unique(np.concatenate([np.array(i.terms, np.int64) for i in items]))
    table = F.broadcast(spark.createDataFrame([(int(t),) for t in asked], "term bigint"))
    holding = np.zeros(len(asked))
    for row in (index.select(F.explode("terms").alias("term")).join(table, "term", "left_semi")
                .groupBy("term").count().collect()):
        holding[np.searchsorted(asked, row.term)] = row["count"]
    # Doubles hold these whole numbers exactly.
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1)))
    queries = []
    for item in items:
        terms = np.searchsorted(asked, np.array(item.terms, np.int64))
        terms = terms[(holding[terms] > 0) & (weights[terms] > 0)]
        queries.append((item.id, terms, weights[terms]))
    held_docs = max(BLOCK_DOCS, HELD_SHARES // len(asked))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[Stretch]:
        for batch in batches:
            for start in range(0, len(batch), held_docs):
                part = batch.slice(start, held_docs)
                ids, lengths = (part.column(c).to_numpy() for c in (0, 1))
                sizes = part.column(2).value_lengths().to_numpy()
                terms, counts = (part.column(c).flatten().to_numpy() for c in (2, 3))
                docs = np.repeat(np.arange(len(ids)), sizes)
                places = np.minimum(np.searchsorted(asked, terms), len(asked) - 1)
                known = asked[places] == terms
                docs, places, counts = docs[known], places[known], counts[known]
                measure = 50 + (50 * lengths * n_docs) // n_terms
                shares = np.zeros((len(ids), len(asked)))
                shares[docs, places] = (10**9 * counts) // (1000 * counts + 20 * measure[docs])
                yield Stretch(ids, shares)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Hits(most) for _ in queries]
        for stretch in stretches(batches):
            for (_, terms, weighing), hits in zip(queries, found):
                if len(terms):
                    stretch.search(terms, weighing, hits)
        for (item, *_), hits in zip(queries, found):
            if len(hits.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(hits.ids), to_arrow_type(kind)), pa.array(hits.ids),
                     pa.array(hits.scores.astype(np.int64))], names=["item_id", "doc_id", "score"])

    return index.mapInArrow(search, f"item_id {kind.simpleString()}, doc_id bigint, score bigint")


def search_documents(docs: DataFrame, items: DataFrame, most: int = 50, doc_id: str = "doc_id",
                     item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``most`` best documents of each item: ``item_id, rank, doc_id, score``."""
    spark, kind = docs.sparkSession, items.schema[item_id].dataType
    numbered = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    index = (count_terms(numbered.where("id is not null"), "id", "text").where("length > 0")
             .checkpoint())
    n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).head()
    asked = (count_terms(items, item_id, text).select("id", F.explode("terms").alias("term"))
             .groupBy("id").agg(F.collect_set("term").alias("terms")).checkpoint())
    passes = asked.count() // PASS_ITEMS + 1
    hits = spark.createDataFrame([], f"item_id {kind.simpleString()}, doc_id bigint, score bigint")
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).collect()
        if part and n_docs:
            hits = hits.union(_search_pass(index, part, kind, n_docs, n_terms, most))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))
