"""Near-duplicate documents by SimHash fingerprints.

Texts with equal fingerprints are one fingerprint from then on. Each fingerprint
is mapped to the number of set bits in each of 32 two-bit segments. The Manhattan
distance of two such vectors never exceeds the Hamming distance of the
fingerprints. The segments are dealt into groups, three more than must agree:
fingerprints within three bits have the same counts in all but three groups, so
they meet in a cell of the grid that the counts of the others span. Within a
cell, the Manhattan distance rules pairs out and the Hamming distance decides.

A cell with very many fingerprints is cut into blocks, and every pair of blocks
is a task of its own. A task gives a spanning forest of the links it finds, not
all pairs, so a large group of near copies costs as many links as it has members.

A text without words has fingerprint zero and links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meetpulse.llm.common import give_back_memory, raw_texts
from meetpulse.llm.components import connected_components

SEED = 42
#: Fingerprints of a cell that are compared with those of another block at once.
BLOCK = 1 << 15
_ODD = np.uint64(0x5555555555555555)


def fingerprint_of(raw: bytes, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included.

    Words are separated by ASCII white space, and A to Z count as lower case. A
    bit is set if more than half of the shingles' XXH64 hashes have it.
    """
    words = raw.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = [xxh64_intdigest(b" ".join(words), SEED)]
    else:
        text = b" ".join(words)
        stops = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *stops[:len(words) - shingle].tolist()]
        hashes = [xxh64_intdigest(text[a:b], SEED)
                  for a, b in zip(starts, (stops[shingle - 1:] - 1).tolist())]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8),
                         axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: str | Column, shingle: int = 3) -> Column:
    """The 64-bit fingerprint of each text, as a signed long."""

    @F.arrow_udf("bigint")
    def fingerprint(column: pa.Array) -> pa.Array:
        found = np.array([fingerprint_of(raw, shingle) for raw in raw_texts(column)], np.uint64)
        give_back_memory()
        return pa.array(found.view(np.int64))

    return fingerprint(text)


def _cells(fingerprint: Column, distance: int, agreeing: int = 3) -> Column:
    """The grid cells of a fingerprint: its segment counts, for each choice of agreeing groups.

    Bits are dealt to the groups in runs; counts are coded as in ``segment_counts``.
    """
    odd = F.lit(int(_ODD))
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(odd)
    low = fingerprint.bitwiseAND(odd)
    counts = low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    groups = agreeing + distance
    edges = [2 * round(32 * g / groups) for g in range(groups + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, agreeing)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def segment_counts(values: np.ndarray) -> np.ndarray:
    """Set bits of each two-bit segment, as many ones in its two bits of the result.

    In this form the Manhattan distance of two vectors is the number of differing bits.
    """
    low, high = values & _ODD, (values >> np.uint64(1)) & _ODD
    return (low | high) | ((low & high) << np.uint64(1))


def spanning_links(fingerprints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between distinct fingerprints.

    Grows one group at a time: a member is compared with all that no group has
    yet, and those it links leave the rest, so each is linked once.
    """
    rest, links, frontier = fingerprints, [], []
    counts = segment_counts(rest)
    while len(rest):
        if not frontier:
            frontier, rest, counts = [rest[0]], rest[1:], counts[1:]
        one = frontier.pop()
        near = np.flatnonzero(np.bitwise_count(segment_counts(one) ^ counts) <= distance)
        near = near[np.bitwise_count(one ^ rest[near]) <= distance]
        if len(near):
            links += [(one, other) for other in rest[near]]
            frontier += list(rest[near])
            rest, counts = np.delete(rest, near), np.delete(counts, near)
    return links


def near_links(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits.

    Not every close pair is listed, but those listed connect the same groups.
    """
    cells = fingerprints.select("fingerprint", F.explode(
        _cells(F.col("fingerprint"), distance)).alias("cell"))
    sizes = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    # Block i of a cell meets each block j >= i; a cell of one block meets itself only.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = (cells.join(sizes, "cell")
              .select("cell", "fingerprint", blocks.alias("blocks"), own.alias("own"))
              .select("cell", "fingerprint", "own", other)
              .select("cell", "fingerprint", F.least("own", "other").alias("i"),
                      F.greatest("own", "other").alias("j")))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by cell and blocks; a group may go on in the next batch."""
        held = np.zeros((0, 4), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate((held, batch.to_numpy(dtype=np.int64)))
            edges = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1
            cut = edges[-1] if len(edges) else 0
            yield links_of(rows[:cut], edges[:-1])
            held = rows[cut:]
        yield links_of(held, [])

    def links_of(rows: np.ndarray, edges) -> pd.DataFrame:
        values = np.ascontiguousarray(rows[:, 3]).view(np.uint64)
        starts = np.concatenate(([0], edges, [len(rows)])).astype(np.int64)
        sizes = np.diff(starts)
        pairs = starts[:-1][sizes == 2]  # most cells hold two
        for side in (segment_counts(values), values):
            pairs = pairs[np.bitwise_count(side[pairs] ^ side[pairs + 1]) <= distance]
        found = list(zip(values[pairs], values[pairs + 1]))
        for start, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
            found += spanning_links(values[start:start + size], distance)
        pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (placed.select("cell", "i", "j", "fingerprint")
            .repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j")
            .mapInPandas(link, "a bigint, b bigint"))


def fingerprint_classes(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """``(fingerprint, root)``: one fingerprint stands for all that links lead to."""
    distinct = fingerprints.select("fingerprint").distinct()
    roots = connected_components(near_links(distinct, distance))
    return (distinct.join(roots, distinct.fingerprint == roots.node, "left")
            .select("fingerprint", F.coalesce("root", "fingerprint").alias("root")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each document.

    ``component_id`` is the smallest document id that links of at most
    ``distance`` bits lead to, its own included; null if no member has an id.
    """
    marked = docs.select(F.col(doc_id).alias("doc_id"),
                         simhash(text, shingle).alias("fingerprint")).checkpoint()
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    labelled = firsts.join(fingerprint_classes(marked, distance), "fingerprint")
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = labelled.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
