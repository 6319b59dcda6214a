"""Token counts by section, from one encoding of each whole document.

A document is encoded once, as it would be for training. The character span of
each token is then joined with the spans of the document's sections. A token
that reaches over a boundary belongs to the section that holds most of its
characters, and to the earlier one if they hold equally many. Tokens outside all
sections are counted apart, so the counts always add up to the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from meetpulse.llm.common import WHITE_SPACE
from meetpulse.llm.encoding import encoder

SECTIONS_TYPE = "array<struct<name:string,start:int,stop:int>>"


def line_sections(text: str | Column) -> Column:
    """Sections by kind of line, in order: title, notice, table or body.

    Every line holds its own line break. The first line with text is the title if
    it is short; lines about a licence or copyright are notices; lines with a bar
    between cells are tables.
    """
    value = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    lines = F.split(value, "(?<=\n)", -1)
    kind = lambda line, i: (
        F.when(F.lower(line).rlike("licen[cs]e|copyright|©"), "notice")
        .when(line.contains(" | "), "table")
        .when((i == 0) & (F.length(line) <= 80)
              & (F.length(F.translate(line, WHITE_SPACE, "")) > 0), "title")
        .otherwise("body"))
    return F.transform(lines, lambda line, i: F.struct(
        kind(line, i).alias("name"), F.length(line).alias("size")))


def _token_spans(ids: np.ndarray, lengths: np.ndarray, raw: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last character of each token.

    A token that holds only some bytes of a character spans that character.
    """
    stops = np.cumsum(lengths[ids])
    characters = np.cumsum((raw & 0xC0) != 0x80)  # number of characters begun by each byte
    return characters[stops - lengths[ids]] - 1, characters[stops - 1]


def attribute(starts: np.ndarray, stops: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The section of each token; sections lie side by side between ``edges``.

    Returns -1 before the first edge and ``len(edges) - 1`` after the last.
    """
    first = np.searchsorted(edges, starts, side="right") - 1
    last = np.searchsorted(edges, stops - 1, side="right") - 1
    section = first.copy()
    for t in np.flatnonzero(first != last):  # few tokens reach over a boundary
        bounds = np.concatenate((
            [starts[t]], edges[first[t] + 1:last[t] + 1], [stops[t]]))
        section[t] = first[t] + int(np.diff(bounds).argmax())
    return section


def tokens_by_section(text: str | Column, sections: Column, tokenizer: str) -> Column:
    """``(n_tokens, n_crossing, sections)``: tokens in all, over a boundary, and by name.

    ``sections`` lists the name and size in characters of each section, in order;
    text after them is counted under an empty name.
    """

    @F.arrow_udf("struct<n_tokens:bigint,n_crossing:bigint,sections:map<string,bigint>>")
    def count(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        model = encoder(tokenizer)
        kind = pa.struct([("n_tokens", pa.int64()), ("n_crossing", pa.int64()),
                          ("sections", pa.map_(pa.string(), pa.int64()))])
        for values, layouts in columns:
            rows = []
            for value, layout in zip(values, layouts):
                value, layout = value.as_py() or "", layout.as_py() or []
                ids = model.encode(value)
                counts: dict[str, int] = {}
                crossing = 0
                if len(ids):
                    starts, stops = _token_spans(
                        ids, model.lengths, np.frombuffer(value.encode(), np.uint8))
                    edges = np.cumsum([0, *(s["size"] for s in layout)])
                    crossing = int((np.searchsorted(edges, starts, side="right")
                                    != np.searchsorted(edges, stops - 1, side="right")).sum())
                    names = [*(s["name"] for s in layout), ""]
                    found = np.bincount(attribute(starts, stops, edges), minlength=len(names))
                    for name, n in zip(names, found.tolist()):
                        if n:
                            counts[name] = counts.get(name, 0) + n
                rows.append({"n_tokens": len(ids), "n_crossing": crossing,
                             "sections": list(counts.items())})
            yield pa.array(rows, type=kind)

    return count(text, sections)
