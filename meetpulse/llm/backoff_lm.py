"""Language-model scores from a weighted backoff automaton.

Every word sequence of the training texts, up to a set length, is counted. A state is a
context of some last words. It has an arc for each word seen after it, with the word's
smoothed log-probability, and a failure arc to the next shorter context with the weight of
backing off. A text is walked once from left to right: each token takes the state's arc
for it, if need be after some failure arcs, adds up their weights, and leaves the next state.

Neither words nor sequences have a bound, and none are left out. Texts stay in blocks as they
were read. Each block sends its distinct sequences once, with their counts, to where all
blocks' counts are added up, gets the sums back, and builds the part of the automaton that
its texts can reach. Words go by a 64-bit hash, and longer sequences by one with so many bits
that fewer than one in a million match another by chance. A row has a sorted stretch of them.

A null or empty text is a single end token. Repeated rows are scored one by one, columns not
named are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meetpulse.llm.common import give_back_memory, raw_texts

#: Stands for the end of a text; no word is empty.
END = b""
#: Text bytes in one block.
BLOCK_BYTES = 16 << 20
#: Text bytes whose sequences of one size share a stretch of hashes.
STRETCH_BYTES = 16 << 20
#: Tokens, in whole texts, that share one automaton.
PART_TOKENS = 1 << 19
#: Tokens after which a long text goes on as another walk, side by side with the first.
WALK_TOKENS = 512

_STEP = np.uint64(0x9E3779B97F4A7C15)


def tokens(raw: bytes) -> list[bytes]:
    """Words between ASCII white space with A to Z in lower case, then the end token."""
    words = raw.lower().split()
    words.append(END)
    return words


class _WordHashes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


_END_HASH = np.uint64(_WordHashes()[END])


def _before(values: np.ndarray) -> np.ndarray:
    """At each place the value of the place before it; zero at the first."""
    moved = np.zeros_like(values)
    moved[1:] = values[:-1]
    return moved


def sequences(words: np.ndarray, order: int,
              bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size: the hash of the sequence ending at each token, and if one text holds it.

    Hashes of words have 64 bits, those of longer sequences only the given number.
    """
    hashes, inside = words, np.ones(len(words), bool)
    follows = _before(words != _END_HASH)
    yield hashes, inside
    for _ in range(1, order):
        hashes = _before(hashes) * _STEP + words
        inside = _before(inside) & follows
        yield hashes >> np.uint64(64 - bits), inside


def _pack(values: np.ndarray) -> bytes:
    """Like bytes of all numbers side by side, since the high ones mostly repeat."""
    values = np.ascontiguousarray(values)
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes, n: int, kind: type = np.uint64) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, n * size, "zstd"), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes, n: int) -> np.ndarray:
    return np.cumsum(_unpack(packed, n), dtype=np.uint64)


def _stretches(hashes: np.ndarray, bits: int, number: int) -> Iterator[tuple[int, slice]]:
    """Where each of ``number`` equal stretches of the hash range lies in sorted hashes."""
    of = ((hashes >> np.uint64(bits - 32)) * np.uint64(number)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(of, prepend=np.uint64(number)))
    for start, end in zip(starts, [*starts[1:], len(of)]):
        yield int(of[start]), slice(start, end)


def text_blocks(docs: DataFrame, learned: Column, doc_id: str, text: str) -> DataFrame:
    """Documents packed into blocks of word hashes, each as part of the task that read it."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32

        def block() -> pa.RecordBatch:
            words, places, counts = np.unique(np.concatenate(texts), return_inverse=True,
                                              return_counts=True)
            order = np.argsort(-counts, kind="stable")  # small numbers for frequent words
            places = np.argsort(order)[places]
            lengths, taught = np.array([len(t) for t in texts]), np.array(marks)
            columns = [[first + number],
                       pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()),
                                                pa.concat_arrays(ids)), [marks],
                       pa.array([lengths], pa.list_(pa.int64())), [int(lengths[taught].sum())],
                       [len(words)], [_pack(words[order])], [_pack(places.astype(np.uint32))]]
            return pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                names=["block", "ids", "learned", "lengths", "taught", "n", "words", "places"])

        known, number, held, texts, marks, ids = _WordHashes(), 0, 0, [], [], []
        for batch in batches:
            for at, raw in enumerate(raw_texts(batch.column(1))):
                texts.append(known.of(tokens(raw)))
                marks.append(batch.column(2)[at].as_py())
                ids.append(batch.column(0).slice(at, 1))
                held += len(raw) + 1
                if held >= BLOCK_BYTES:
                    yield block()
                    known, number, held, texts, marks, ids = _WordHashes(), number + 1, 0, [], [], []
        if texts:
            yield block()
        give_back_memory()

    return docs.select(doc_id, text, F.coalesce(learned, F.lit(False))).mapInArrow(
        pack, f"block bigint, ids array<{kind}>, learned array<boolean>, lengths array<bigint>, "
              "taught bigint, n bigint, words binary, places binary")


def _block_words(row: dict) -> np.ndarray:
    """The word hashes of all tokens of a block."""
    return _unpack(row["words"], row["n"])[
        _unpack(row["places"], sum(row["lengths"]), np.uint32)]


def count_sequences(blocks: DataFrame, order: int, bits: int, stretches: int) -> DataFrame:
    """For each block, the training counts of its distinct sequences, in order of their hashes.

    ``distinct`` adds up to the number of sequences of each size that the training texts have.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                taught, rows = np.repeat(row["learned"], row["lengths"]), []
                for size, (hashes, inside) in enumerate(sequences(_block_words(row), order, bits), 1):
                    distinct, places = np.unique(hashes[inside], return_inverse=True)
                    counts = np.bincount(places[taught[inside]], minlength=len(distinct))
                    rows += [(row["block"], size, at, part.stop - part.start,
                              _pack_sorted(distinct[part]), _pack(counts[part].astype(np.uint64)))
                             for at, part in _stretches(distinct, bits if size > 1 else 64, stretches)]
                types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    names=["block", "size", "stretch", "n", "hashes", "counts"])
        give_back_memory()

    def add_up(table: pa.Table) -> pa.Table:
        sizes = table.column("n").to_pylist()
        hashes, counts = (np.concatenate([read(p, n) for p, n in zip(table.column(c).to_pylist(), sizes)])
                          for c, read in (("hashes", _unpack_sorted), ("counts", _unpack)))
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        sums = np.add.reduceat(counts[order], np.flatnonzero(new))
        counts[order] = sums[np.cumsum(new) - 1]
        replies = [_pack(part) for part in np.split(counts, np.cumsum(sizes)[:-1])]
        return (table.select(["block", "size", "stretch", "n"])
                .append_column("counts", pa.array(replies, pa.binary()))
                .append_column("distinct", pa.array([int((sums > 0).sum())] + [0] * (len(sizes) - 1))))

    sent = blocks.mapInArrow(
        send, "block bigint, size int, stretch int, n int, hashes binary, counts binary")
    return sent.groupBy("size", "stretch").applyInArrow(
        add_up, "block bigint, size int, stretch int, n int, counts binary, distinct bigint")


class Automaton:
    """The states and arcs that some texts can reach.

    ``found`` yields for each size of sequence the place among the distinct ones of the
    sequence ending at each token (-1: none), and their training counts. Only those of the next
    smaller size are held.
    """

    def __init__(self, found: Iterator[tuple[np.ndarray, np.ndarray]], order: int, uniform: int,
                 prior: float):
        self.order = order
        back, fail = [np.zeros(1)], [np.zeros(1, np.int32)]  # state 0 has no context
        keys, weights, targets, n_states = [], [], [], 1
        shorter = lasting = shares = states = None
        for size, (places, counts) in enumerate(found, 1):
            # Where each distinct sequence ends for the first time.
            ends = np.zeros(len(counts), np.int32)
            inside = np.flatnonzero(places >= 0)[::-1]
            ends[places[inside]] = inside
            del inside
            if size == 1:
                self.words, width = places, len(counts)
                shares_now = (counts + 1) / uniform
                arcs, source = np.arange(width), np.zeros(width, np.int64)
            else:
                context = shorter[ends - 1]
                shares_now = counts + prior * shares[shorter[ends]]
                shares_now /= lasting[context] + prior
                arcs = np.flatnonzero(counts > 0)
                source = states[context[arcs]].astype(np.int64)
                del context
            ending = ends[arcs]
            suffix = np.zeros(len(arcs), np.int32) if size == 1 else states[shorter[ending]]
            if size < order:
                seen = counts[arcs] > 0
                states = np.zeros(len(counts), np.int32)
                states[arcs[seen]] = n_states + np.arange(seen.sum())
                n_states += int(seen.sum())
                back.append(np.log10(prior / (counts[arcs[seen]] + prior)))
                fail.append(suffix[seen])
                suffix = states[arcs]  # the longest context leaves out no word yet
            # States of longer contexts have greater numbers, so the parts follow in order.
            source = source * width + self.words[ending]
            by_key = np.argsort(source)
            keys.append(source[by_key])
            weights.append(np.log10(shares_now[arcs[by_key]]))
            targets.append(suffix[by_key])
            shorter, lasting, shares = places, counts, shares_now
            del places, counts, shares_now, source, by_key, arcs, ending, suffix, ends
        del shorter, lasting, shares, states
        self.width, self.back, self.fail = width, np.concatenate(back), np.concatenate(fail)
        self.keys, self.weights = np.concatenate(keys), np.concatenate(weights)
        self.targets = np.concatenate(targets)

    def walk(self, lengths: np.ndarray) -> np.ndarray:
        """The weight that each token adds, with all texts walked side by side.

        A long text goes on in further walks. Each starts as many tokens early as a state
        remembers, so that it has the right state when its own tokens begin.
        """
        stops = np.cumsum(lengths)
        pieces = -(-lengths // WALK_TOKENS)
        text = np.repeat(np.arange(len(lengths)), pieces)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        own = (stops - lengths)[text] + nth * WALK_TOKENS
        start = np.where(nth > 0, own - (self.order - 1), own)
        length = np.minimum(own + WALK_TOKENS, stops[text]) - start
        longest = np.argsort(-length, kind="stable")
        own, start, length = own[longest], start[longest], length[longest]
        state, out = np.zeros(len(start), np.int64), np.zeros(len(self.words))
        for step in range(length[0] if len(length) else 0):
            walking = np.searchsorted(-length, -step)  # those longer than this step
            place = start[:walking] + step
            word, at, added = self.words[place], state[:walking].copy(), np.zeros(walking)
            open_ = np.arange(walking)
            while len(open_):
                wanted = at[open_] * self.width + word[open_]
                arc = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                found = self.keys[arc] == wanted
                taken = open_[found]
                added[taken] += self.weights[arc[found]]
                state[taken] = self.targets[arc[found]]
                open_ = open_[~found]
                added[open_] += self.back[at[open_]]
                at[open_] = self.fail[at[open_]]
            counted = place >= own[:walking]
            out[place[counted]] = added[counted]
        return out


def token_weights(found: list[tuple[np.ndarray, np.ndarray]], lengths: np.ndarray, uniform: int,
                  prior: float) -> np.ndarray:
    """The log10 probability of each token of a block, a part of its texts at a time."""
    stops = np.cumsum(lengths)
    weights, cuts = [], np.flatnonzero(np.diff((stops - 1) // PART_TOKENS)) + 1
    for part in np.split(np.arange(len(lengths)), cuts):
        tokens_of = slice(stops[part[0]] - lengths[part[0]], stops[part[-1]])

        def of_part() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for places, counts in found:
                own = places[tokens_of].copy()
                held = own >= 0
                distinct, own[held] = np.unique(own[held], return_inverse=True)
                yield own, counts[distinct]

        weights.append(Automaton(of_part(), len(found), uniform, prior).walk(lengths[part]))
    return np.concatenate(weights)


def score_documents(docs: DataFrame, learned: Column, doc_id: str = "doc_id", text: str = "text",
                    order: int = 3, prior: float = 16.0) -> DataFrame:
    """Token counts and log10 probabilities of all documents, learned from the marked ones.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: the base score
    takes each token by itself, with one added to every count. ``prior`` is how many
    sightings the probability after the next shorter context weighs.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).head()[0]
    blocks = text_blocks(docs, learned, doc_id, text).checkpoint()
    bits = min(64, max(32, size.bit_length() + 20))
    counts = count_sequences(blocks, order, bits, size // STRETCH_BYTES + 1).checkpoint()
    total = blocks.agg(F.coalesce(F.sum("taught"), F.lit(0))).head()[0]
    distinct = counts.where("size = 1").agg(F.coalesce(F.sum("distinct"), F.lit(0))).head()[0]
    uniform = total + distinct + 1

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        lengths = np.array(row["lengths"])
        replies: dict[int, list] = {size: [] for size in range(1, order + 1)}
        for reply in right.sort_by("stretch").to_pylist():
            replies[reply["size"]].append(_unpack(reply["counts"], reply["n"]))

        def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for size, (hashes, inside) in enumerate(sequences(_block_words(row), order, bits), 1):
                places = np.full(len(hashes), -1, np.int32)
                places[inside] = np.unique(hashes[inside], return_inverse=True)[1]
                yield places, np.concatenate([np.zeros(0), *replies.pop(size)])

        whole = list(found())
        known = whole[0][1][whole[0][0]]
        starts = np.cumsum(lengths) - lengths
        add_up = lambda values: np.add.reduceat(values, starts)
        result = pa.table({
            "doc_id": left.column("ids").combine_chunks().flatten(), "n_tokens": lengths,
            "n_known": add_up((known > 0).astype(np.int64)),
            "train_tokens": np.full(len(lengths), total),
            "base_score": add_up(np.log10((known + 1) / uniform)),
            "score": add_up(token_weights(whole, lengths, uniform, prior))})
        give_back_memory()
        return result

    kind = docs.schema[doc_id].dataType.simpleString()
    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double")
