"""Byte-pair encoding and decoding with a transducer lexicon of frequent words.

Words that make up a fair share of the corpus are compiled into a minimal acyclic
transducer: words share the states of their common endings, and the sum of the
outputs along a word's path is its number, which leads to its token ids. Workers
map the automaton from a file instead of unpacking it. Any other word is merged
exactly, pair by pair, in the order of the vocabulary file, by the tokenizers
library's BPE model.

A null text encodes to no ids, and no ids decode to an empty text. The strings of
special tokens in a text become their ids, as the tokenizers library has it.
"""

from __future__ import annotations

import json
import mmap
import tempfile
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meetpulse.llm.common import give_back_memory, texts
from meetpulse.llm.encoding import byte_values, pieces

#: How byte-level tokenizers of this family split a text into units to merge.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class Merges:
    """The vocabulary file: the bytes of each id, special tokens, and the merging of a unit."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        values = byte_values()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes = {i: bytes(map(values.__getitem__, token))
                      for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        self.printable = {b: c for c, b in values.items()}
        self.model = Tokenizer.from_file(path).model
        self.splitter = (regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
                         if self.special else None)

    def merge(self, unit: bytes) -> list[int]:
        """Join the neighbouring pair of lowest rank, leftmost first, until none is left."""
        printable = unit.decode("latin-1").translate(self.printable)
        return [token.id for token in self.model.tokenize(printable)]


@cache
def merges(path: str) -> Merges:
    """One vocabulary for each worker process and file."""
    return Merges(path)


class Transducer:
    """Minimal acyclic transducer from words to id lists, as flat integer arrays.

    The arc of state ``s`` for byte ``b`` lies at ``base[s] + b``, if ``owner`` there is
    ``s``; the arcs of all states interleave. An arc's output counts the words that sort
    before its branch, and a final state counts one for the word that ends there, so
    outputs add up to a word's rank.
    """

    FIELDS = ("base", "final", "owner", "targets", "outputs", "starts", "ids")

    def __init__(self, arrays: dict[str, np.ndarray]):
        for field in self.FIELDS:
            # Plain views of the mapped file; a lookup touches a few entries.
            setattr(self, field, memoryview(arrays[field]))

    @classmethod
    def compile(cls, lexicon: dict[bytes, list[int]]) -> Transducer:
        """States are registered by what follows from them, so equal endings become one."""
        words = sorted(lexicon)
        registry: dict[tuple, int] = {}
        states: list[tuple[bool, tuple]] = []
        counts: list[int] = []

        def register(node: list) -> int:
            key = (node[0], tuple(node[1]))
            if key not in registry:
                registry[key] = len(states)
                states.append(key)
                counts.append(node[0] + sum(counts[target] for _, target in node[1]))
            return registry[key]

        path, previous = [[False, []]], b""
        for word in words:
            shared = 0
            while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
                shared += 1
            for depth in range(len(previous), shared, -1):
                path[depth - 1][1].append((previous[depth - 1], register(path.pop())))
            path += [[False, []] for _ in word[shared:]]
            path[-1][0] = True
            previous = word
        for depth in range(len(previous), 0, -1):
            path[depth - 1][1].append((previous[depth - 1], register(path.pop())))
        root = register(path[0])
        order = [root, *(s for s in range(len(states)) if s != root)]  # the root is state 0
        place = {s: i for i, s in enumerate(order)}
        base, final = [0] * len(order), [states[s][0] for s in order]
        owner: dict[int, int] = {}
        targets: dict[int, int] = {}
        outputs: dict[int, int] = {}
        # The states with most arcs come first; those with fewer fill the gaps. Each search
        # goes on from the last state with as many arcs. Every base stays positive.
        width = free = 0
        for state in sorted(order, key=lambda s: -len(states[s][1])):
            ends, arcs = states[state]
            if not arcs:
                break
            if len(arcs) != width:
                width, free = len(arcs), 256
            start, labels = free - arcs[0][0], [label for label, _ in arcs]
            while free in owner or any(start + label in owner for label in labels):
                free, start = free + 1, start + 1
            base[place[state]] = start
            before = int(ends)
            for label, target in arcs:
                owner[start + label] = place[state]
                targets[start + label] = place[target]
                outputs[start + label] = before
                before += counts[target]
        size = max(owner, default=0) + 257
        sizes = [len(lexicon[w]) for w in words]
        return cls({name: np.array(values, dtype=np.int32) for name, values in zip(cls.FIELDS, (
            base, final, *([table.get(i, -1) for i in range(size)]
                           for table in (owner, targets, outputs)),
            np.cumsum([0, *sizes]), [i for w in words for i in lexicon[w]]))})

    def __len__(self) -> int:
        return len(self.starts) - 1

    def lookup(self, word: bytes) -> list[int] | None:
        """The ids of a word in the lexicon."""
        state = number = 0
        base, owner, targets, outputs = self.base, self.owner, self.targets, self.outputs
        for byte in word:
            arc = base[state] + byte
            if owner[arc] != state:
                return None
            number += outputs[arc]
            state = targets[arc]
        if not self.final[state]:
            return None
        return self.ids[self.starts[number]:self.starts[number + 1]].tolist()

    def to_bytes(self) -> bytes:
        arrays = [np.asarray(getattr(self, field), dtype=np.int32) for field in self.FIELDS]
        return np.array([len(a) for a in arrays], dtype=np.int32).tobytes() + b"".join(
            a.tobytes() for a in arrays)

    @classmethod
    def mapped(cls, raw: bytes) -> Transducer:
        """The same automaton over a memory-mapped file that goes when its worker ends."""
        with tempfile.TemporaryFile() as file:
            file.write(raw)
            file.flush()
            flat = np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), np.int32)
        sizes = flat[:len(cls.FIELDS)]
        stops = len(cls.FIELDS) + np.cumsum(sizes)
        return cls({f: flat[stop - size:stop] for f, size, stop in zip(cls.FIELDS, sizes, stops)})


def units_of(piece: str) -> list[str]:
    """The units to merge in a piece of text."""
    if piece.isascii() and piece[1:].isalpha() and piece[0] == " ":
        return [piece]
    return SPLIT.findall(piece)


def frequent_units(docs: DataFrame, text: str = "text", min_share: float = 2 ** -16,
                   max_counted: int = 500_000) -> list[str]:
    """The units that make up at least ``min_share`` of all units of the corpus.

    Every text is counted. Counts are handed on for each stretch of about
    ``max_counted`` different pieces, without the units below half the share within the
    stretch. So a unit's sum lacks at most half the share: none that reaches the share is
    missed, and all that are returned reach half of it. There are at most
    ``2 / min_share`` of them at any size.
    """

    def frequent(whole: Counter[str]) -> pa.RecordBatch:
        units: Counter[str] = Counter()
        for piece, n in whole.items():
            for unit in units_of(piece):
                units[unit] += n
        total = units.total()
        kept = {unit: n for unit, n in units.items() if n >= total * min_share / 2}
        return pa.RecordBatch.from_arrays(  # a null unit carries the total
            [pa.array([None, *kept], pa.string()), pa.array([total, *kept.values()], pa.int64())],
            names=["unit", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole: Counter[str] = Counter()
        for batch in batches:
            for value in texts(batch.column(0)):
                first, *rest = pieces(value)
                if first:
                    whole[first] += 1
                whole.update(map(" ".__add__, rest))
                if len(whole) > max_counted:
                    yield frequent(whole)
                    whole.clear()
        yield frequent(whole)
        whole.clear()
        give_back_memory()

    counted = (docs.select(text).mapInArrow(count, "unit string, n bigint")
               .groupBy("unit").agg(F.sum("n").alias("n")).checkpoint())
    total = counted.where("unit is null").agg(F.coalesce(F.sum("n"), F.lit(0))).head()[0]
    return [row[0] for row in counted.where(
        F.col("unit").isNotNull() & (F.col("n") >= total * min_share / 2)).collect()]


def compile_lexicon(units: list[str], vocabulary: str) -> bytes:
    """The transducer of the given units, ready to send to the workers."""
    model = merges(vocabulary)
    return Transducer.compile({u.encode(): model.merge(u.encode()) for u in units}).to_bytes()


class Encoder:
    """Encodes texts by the lexicon, and by merging what the lexicon lacks."""

    def __init__(self, lexicon: bytes, vocabulary: str, max_known: int = 200_000):
        self.lexicon = Transducer.mapped(lexicon)
        self.model = merges(vocabulary)
        self.max_known = max_known
        self.known: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids: list[int] = []
        for unit in units_of(piece):
            raw = unit.encode()
            found = self.lexicon.lookup(raw)
            ids += self.model.merge(raw) if found is None else found
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        model = self.model
        if model.splitter and any(s in text for s in model.special):
            parts = [np.array([model.special[p]], dtype=np.int32) if p in model.special
                     else self.encode(p) for p in model.splitter.split(text) if p]
            return np.concatenate(parts)
        if len(self.known) > self.max_known:
            self.known.clear()
        known, out = self.known, []
        first, *rest = pieces(text)
        if first:
            out.append(self._piece(first))
        for piece in rest:
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = self._piece(" " + piece)
            out.append(ids)
        return np.frombuffer(b"".join(out), dtype=np.int32)


_ENCODERS: dict[tuple[int, str], Encoder] = {}


def _encoder(lexicon: bytes, vocabulary: str) -> Encoder:
    """The worker's encoder; a worker keeps the last one it used."""
    key = hash(lexicon), vocabulary
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(lexicon, vocabulary)
    return _ENCODERS[key]


def _encoded(encoder: Encoder, column: pa.Array) -> pa.ListArray:
    found = [encoder.encode(value) for value in texts(column)]
    stops = np.cumsum([0, *map(len, found)]).astype(np.int32)
    flat = np.concatenate(found) if found else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(stops), pa.array(flat, pa.int32()))


def _decoded(of: dict[int, bytes], column: pa.ListArray) -> pa.StringArray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    stops = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return pa.array([b"".join(map(of.__getitem__, flat[a:b].tolist())).decode("utf-8", "replace")
                     for a, b in zip([0, *stops[:-1]], stops)], pa.string())


def bpe_encode(text: str | Column, lexicon: bytes, vocabulary: str) -> Column:
    """The token ids of each text, as an array column."""

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(lexicon, vocabulary)
        for column in columns:
            yield _encoded(encoder, column)

    return encode(text)


def bpe_decode(ids: str | Column, vocabulary: str) -> Column:
    """The text of each id array; bytes that aren't UTF-8 become replacement characters."""

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = merges(vocabulary).bytes
        for column in columns:
            yield _decoded(of, column)

    return decode(ids)


def bpe_round_trip(text: str | Column, lexicon: bytes, vocabulary: str) -> Column:
    """``ids`` of each text and the text ``decoded`` from them, by one worker for both."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode_and_decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(lexicon, vocabulary)
        for column in columns:
            ids = _encoded(encoder, column)
            yield pa.StructArray.from_arrays([ids, _decoded(encoder.model.bytes, ids)],
                                             names=["ids", "decoded"])
            del column, ids
            give_back_memory()

    return encode_and_decode(text)
