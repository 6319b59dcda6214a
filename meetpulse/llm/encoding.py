"""Fast exact encoding with a byte-level BPE tokenizer from the tokenizers library.

A byte-level tokenizer never joins text across a space that follows a character
other than white space, so a text can be cut there and each piece encoded by
itself. Words repeat, so most pieces have been encoded before.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache

import numpy as np
from tokenizers import Tokenizer

_CUT = re.compile(r"(?<=\S) ")
_RUN = re.compile(r"\s\s")
#: Up to here, every version of Unicode agrees on what a letter is.
_LAST_LATIN = "\u024f"


def pieces(text: str) -> list[str]:
    """The text cut before each space that follows a visible character.

    Every piece but the first has lost the space it began with.
    """
    return _CUT.split(text) if _RUN.search(text) or text[:1] == " " else text.split(" ")


def byte_values() -> dict[str, int]:
    """The printable stand-in of each byte in the vocabulary of a byte-level tokenizer."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(moved)}


class PieceEncoder:
    """A tokenizer with a bounded memory of pieces encoded before."""

    def __init__(self, path: str, max_pieces: int = 800_000):
        # Spark runs a Python worker for each core, so a worker encodes with one thread.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        values = byte_values()
        self.printable = {b: c for c, b in values.items()}
        self.lengths = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.lengths[i] = len(token.encode() if token in self.special
                                  else bytes(map(values.__getitem__, token)))
        self.marks = {m: self.library(m) for m in ".,;:!?"}
        self.newline = self.library("\n")
        self.half = max_pieces // 2
        self.known = _Known(self, {})

    def library(self, text: str) -> bytes:
        """Ids of the text as the library gives them, in 4 bytes each."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of the text, as the library's ``encode`` without special tokens gives them."""
        if any(s in text for s in self.special):
            return np.frombuffer(self.library(text), dtype=np.uint32)
        if len(self.known) > self.half:
            # What the older half knew and nobody asked for since is forgotten.
            self.known = _Known(self, self.known.forget_older())
        if _RUN.search(text) or text[:1].isspace():
            first, *rest = _CUT.split(text)
            ids = [self.library(" " + p) if p[:1].isspace() else self.known[p] for p in rest]
        else:
            # A single line break is a token of its own, so a line can start a piece.
            first, *rest = text.replace("\n", " \n").split(" ")
            ids = map(self.known.__getitem__, rest)
        ids = self.library(first) + b"".join(ids)
        return np.frombuffer(ids, dtype=np.uint32)

    def piece(self, piece: str) -> bytes:
        """Ids of a piece that follows a space, or that starts with a line break instead."""
        start = b"" if piece[:1] != "\n" else self.newline
        word = piece[1:] if start else piece
        space = "" if start else " "
        if word.isalpha() and max(word) <= _LAST_LATIN:
            return start + self._word(space + word)
        if word[-1:] in self.marks and word[:-1].isalpha() and max(word) <= _LAST_LATIN:
            # A closing mark is a token of its own, and most such words are known without it.
            bare = start + self._word(space + word[:-1]) if start else self.known[word[:-1]]
            return bare + self.marks[word[-1]]
        return self.library(piece if start else " " + piece)

    def _word(self, word: str) -> bytes:
        """Ids of Latin letters after at most a space: one unit that the tokenizer merges."""
        if word.isascii():
            printable = word.replace(" ", self.printable[32])
        else:
            printable = "".join(map(self.printable.__getitem__, word.encode()))
        return array("I", [t.id for t in self.model.tokenize(printable)]).tobytes()


class _Known(dict):
    """Pieces and their ids; what it lacks comes from an older memory or is encoded."""

    def __init__(self, encoder: PieceEncoder, older: dict):
        super().__init__()
        self.encoder, self.older = encoder, older

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encoder.piece(piece)
        self[piece] = ids
        return ids

    def forget_older(self) -> dict:
        self.older = {}
        return self


@cache
def encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process and tokenizer file."""
    return PieceEncoder(path)
