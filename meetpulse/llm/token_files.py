"""Token files: concatenated token ids with Elias-Fano document boundaries.

Documents are laid out in ascending id order over range partitions. Each row of
the stored table is one segment: a run of documents, their ids as one
little-endian array (2 bytes an id where the vocabulary allows it, else 4), and
two Elias-Fano sequences, one of the document boundaries and one of the document
ids. A boundary is found in place by a select on the sequence's high bits, so no
table of 64-bit offsets is stored. Segments are Parquet rows, so a lost task is
simply written again and readers need nothing but Spark.

A null text is an empty document; rows without a document id come first; rows
with equal ids stay side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meetpulse.llm.common import texts
from meetpulse.llm.encoding import encoder

#: A segment is closed at this many token ids, which bounds what a task holds.
SEGMENT_IDS = 1 << 20
#: One stored position of the high bits for so many elements, from which a select scans on.
SELECT_EVERY = 64

SEGMENT_SCHEMA = ("part int, offset bigint, n_docs bigint, n_ids bigint, n_unnamed bigint, width int, "
                  "ids binary, bounds binary, first_doc bigint, doc_ids binary")
_SEGMENT_ARROW = pa.schema([
    ("part", pa.int32()), ("offset", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64()),
    ("n_unnamed", pa.int64()), ("width", pa.int32()), ("ids", pa.binary()),
    ("bounds", pa.binary()), ("first_doc", pa.int64()), ("doc_ids", pa.binary())])


class EliasFano:
    """A non-decreasing sequence in about ``2 + log2(last / size)`` bits an element.

    The low bits of each element are packed side by side. The high bits are
    unary: element ``i`` sets bit ``high(i) + i``. Samples of those positions
    let ``select`` start near its element.
    """

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray,
                 samples: np.ndarray):
        self.size, self.low_bits, self.low, self.high, self.samples = (
            size, low_bits, low, high, samples)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        size = len(values)
        last = int(values[-1]) if size else 0
        low_bits = max(0, (last // max(size, 1)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(),
                          bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)
        bits = np.zeros(int(places[-1]) + 1 if size else 0, dtype=np.uint8)
        bits[places] = 1
        return cls(size, low_bits, low, np.packbits(bits, bitorder="little"),
                   places[::SELECT_EVERY].astype(np.uint32))

    def select(self, i: int) -> int:
        """Element ``i``, read without unpacking the sequence."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        place = int(self.samples[i // SELECT_EVERY])
        missing = i % SELECT_EVERY
        while missing:
            place += 1
            missing -= (int(self.high[place >> 3]) >> (place & 7)) & 1
        start = i * self.low_bits
        window = int.from_bytes(self.low[start >> 3:(start + self.low_bits + 7) >> 3].tobytes(),
                                "little")
        low = (window >> (start & 7)) & ((1 << self.low_bits) - 1)
        return ((place - i) << self.low_bits) | low

    def all(self) -> np.ndarray:
        """The whole sequence."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.size]
        high = (places - np.arange(self.size)).astype(np.uint64) << np.uint64(self.low_bits)
        bits = np.unpackbits(self.low, bitorder="little")[:self.size * self.low_bits]
        shifts = np.arange(self.low_bits, dtype=np.uint64)
        low = bits.reshape(self.size, self.low_bits).astype(np.uint64) << shifts
        return (high + low.sum(axis=1, dtype=np.uint64)).astype(np.int64)

    def to_bytes(self) -> bytes:
        head = np.array([self.size, self.low_bits, len(self.low), len(self.high)], dtype="<u8")
        return b"".join(part.tobytes() for part in (
            head, self.low, self.high, self.samples.astype("<u4")))

    @classmethod
    def from_bytes(cls, raw: bytes) -> EliasFano:
        size, low_bits, n_low, n_high = map(int, np.frombuffer(raw, "<u8", 4))
        low = np.frombuffer(raw, np.uint8, n_low, 32)
        high = np.frombuffer(raw, np.uint8, n_high, 32 + n_low)
        return cls(size, low_bits, low, high, np.frombuffer(raw, "<u4", -1, 32 + n_low + n_high))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every document and store its ids, ``end_id`` last, in ascending id order."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        model = encoder(tokenizer)
        width = 2 if len(model.lengths) <= 1 << 16 else 4
        end = np.array([end_id], dtype=f"<u{width}")
        names, runs, sizes, before = [], [], [], 0

        held = 0

        def close() -> pa.RecordBatch:
            named = np.array([n for n in names if n is not None], dtype=np.int64)
            first = int(named[0]) if len(named) else None
            row = {
                "part": part, "offset": before, "n_docs": len(names), "n_ids": held,
                "n_unnamed": len(names) - len(named), "width": width, "ids": b"".join(runs),
                "bounds": EliasFano.of(np.cumsum(sizes)).to_bytes(), "first_doc": first,
                # Unsigned distances: ids may be negative or far apart.
                "doc_ids": EliasFano.of(named.view(np.uint64) - np.uint64((first or 0) % 2**64))
                .to_bytes()}
            return pa.RecordBatch.from_pylist([row], schema=_SEGMENT_ARROW)

        for batch in batches:
            for name, value in zip(batch.column(0), texts(batch.column(1))):
                ids = np.append(model.encode(value).astype(end.dtype), end)
                names.append(name.as_py())
                runs.append(ids.tobytes())
                sizes.append(len(ids))
                held += len(ids)
                if held >= SEGMENT_IDS:
                    yield close()
                    names, runs, sizes, before, held = [], [], [], before + held, 0
        if names:
            yield close()

    (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
     # The checksum lets rows that share an id spread over tasks and fixes their order.
     .repartitionByRange("doc_id", F.crc32(F.col("text").cast("binary")))
     .sortWithinPartitions("doc_id", F.crc32(F.col("text").cast("binary")))
     .mapInArrow(segments, SEGMENT_SCHEMA)
     .write.mode("errorifexists").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored segments, each with ``start``: the ids of all segments before it.

    A segment knows what lies before it in its part, so only the sizes of the
    parts, one number for each task that wrote, are summed up here.
    """
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    parts, total = [], 0
    for part, n_ids in sorted(stored.groupBy("part").agg(F.sum("n_ids")).collect()):
        parts.append((part, total))
        total += n_ids
    starts = spark.createDataFrame(parts, "part int, part_start bigint")
    return (stored.join(starts, "part")
            .withColumn("start", F.col("part_start") + F.col("offset")).drop("part_start"))


def documents_in(segments: DataFrame) -> DataFrame:
    """One row for each stored document: id, start, number of ids and their CRC-32."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                stops = EliasFano.from_bytes(row["bounds"]).all()
                starts = np.concatenate(([0], stops[:-1]))
                named = EliasFano.from_bytes(row["doc_ids"]).all() + np.int64(row["first_doc"] or 0)
                yield pa.RecordBatch.from_arrays([
                    pa.array([None] * row["n_unnamed"] + named.tolist(), pa.int64()),
                    pa.array(starts + row["start"]),
                    pa.array(stops - starts),
                    pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, stops)],
                             pa.int64()),
                ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (segments.select("ids", "width", "bounds", "n_unnamed", "first_doc", "doc_ids", "start")
            .mapInArrow(unpack, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
