"""Licence notices in documents, found with a suffix automaton of licence texts.

All licence templates and phrases go into one generalised suffix automaton over
words. Each document is streamed through it once. At every word the automaton
gives the longest run ending there that occurs in some template (the matching
statistics). Phrases are read off the state; long maximal runs are chained per
template, in the template's order, into spans with the share of it they cover.

A null or empty text has no words, no places, no spans and a score of 0.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from meetpulse.llm.common import raw_texts

#: Phrases that name a licence by themselves.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Notices and the opening terms of common licences.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so"""),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at"""),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation"""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met"""),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"""),
]

#: Creative Commons licences by label.
CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
for _label, _name in CREATIVE_COMMONS.items():
    TEMPLATES.append((_label, f"Licensed under {_label.upper().replace('-', ' ', 1)} 4.0."))
    TEMPLATES += [(_label, f"This work is licensed under {article} Creative Commons {_name} 4.0 "
                           "International License") for article in ("a", "the")]

#: Bytes that are not in a word become spaces; A to Z become lower case.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))

SCAN_TYPE = ("struct<n_words:bigint,places:array<struct<label:string,start:bigint>>,"
             "spans:array<struct<label:string,start:bigint,stop:bigint,covered:double>>>")
_ARROW_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("places", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()),
                                  ("stop", pa.int64()), ("covered", pa.float64())]))),
])


def words(raw: bytes) -> list[bytes]:
    """Runs of digits, letters a to z and non-ASCII characters, in lower case."""
    return raw.translate(_WORD_BYTES).split()


class LicenseAutomaton:
    """Suffix automaton of several word sequences.

    ``arcs[s]`` maps a word to the next state, ``fail[s]`` is the state of the
    longest proper suffix in another class, ``longest[s]`` the length of the
    longest run that ends in state ``s``.
    """

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        self.arcs: list[dict[bytes, int]] = [{}]
        self.fail = [-1]
        self.longest = [0]
        self.labels = [label for label, _ in templates]
        self.sizes = []
        ends: dict[int, set[tuple[int, int]]] = {}
        for t, (_, text) in enumerate(templates):
            state = 0
            sequence = words(text.encode())
            self.sizes.append(len(sequence))
            for position, word in enumerate(sequence, 1):
                state = self._extend(state, word)
                ends.setdefault(state, set()).add((t, position))
        phrase_states = []
        for phrase, label in phrases.items():
            state, sequence = 0, words(phrase.encode())
            for word in sequence:
                state = self._extend(state, word)
            phrase_states.append((sequence, label))
        # A run that ends in a state also ends wherever a longer run in its subtree does.
        for state in sorted(range(1, len(self.arcs)), key=lambda s: -self.longest[s]):
            ends.setdefault(self.fail[state], set()).update(ends.get(state, ()))
        self.ends = [sorted(ends.get(s, ())) for s in range(len(self.arcs))]
        self.phrases: list[list[tuple[str, int]]] = [[] for _ in self.arcs]
        found = {}
        for sequence, label in phrase_states:
            state = 0
            for word in sequence:
                state = self.arcs[state][word]
            found.setdefault(state, []).append((label, len(sequence)))
        for state in sorted(range(1, len(self.arcs)), key=self.longest.__getitem__):
            self.phrases[state] = found.get(state, []) + self.phrases[self.fail[state]]

    def _state(self, arcs: dict[bytes, int], fail: int, longest: int) -> int:
        self.arcs.append(arcs)
        self.fail.append(fail)
        self.longest.append(longest)
        return len(self.arcs) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state of exactly ``parent``'s longest run plus ``word``, split off if needed."""
        child = self.arcs[parent][word]
        if self.longest[child] == self.longest[parent] + 1:
            return child
        twin = self._state(dict(self.arcs[child]), self.fail[child], self.longest[parent] + 1)
        self.fail[child] = twin
        while parent >= 0 and self.arcs[parent].get(word) == child:
            self.arcs[parent][word] = twin
            parent = self.fail[parent]
        return twin

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.arcs[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.longest[last] + 1)
        parent = last
        while parent >= 0 and word not in self.arcs[parent]:
            self.arcs[parent][word] = new
            parent = self.fail[parent]
        if parent >= 0:
            self.fail[new] = self._split(parent, word)
        return new

    def scan(self, sequence: list[bytes], min_run: int) -> tuple[list, list]:
        """Phrase places, and maximal runs of at least ``min_run`` words as (end, length, state)."""
        arcs, fail, longest, phrases = self.arcs, self.fail, self.longest, self.phrases
        root = arcs[0]
        places, runs = [], []
        state = length = 0
        for i, word in enumerate(sequence):
            if not state and word not in root:
                continue
            step = arcs[state].get(word)
            if step is None:
                if length >= min_run:
                    runs.append((i, length, state))
                while state > 0 and word not in arcs[state]:
                    state = fail[state]
                length = longest[state]
                step = arcs[state].get(word)
                if step is None:
                    length = 0
                    continue
            state = step
            length += 1
            for label, size in phrases[state]:
                if length >= size:
                    places.append((label, i + 1 - size))
        if length >= min_run:
            runs.append((len(sequence), length, state))
        return places, runs

    def spans(self, runs: list, max_gap: int) -> list[tuple[str, int, int, float]]:
        """Chain runs that follow each other both in the document and in one template."""
        open_chains: dict[int, list[int]] = {}
        done = []
        for end, length, state in runs:
            seen = set()
            for template, position in self.ends[state]:
                chain = open_chains.get(template)
                if chain and end - length - chain[1] <= max_gap and position > chain[2]:
                    # Words that two neighbouring runs share count once.
                    new = min(length, position - chain[2], end - chain[1])
                    chain[1:] = [end, position, chain[3] + new]
                elif template not in seen:
                    if chain:
                        done.append((template, chain))
                    open_chains[template] = [end - length, end, position, length]
                seen.add(template)
        done += open_chains.items()
        return sorted((self.labels[t], c[0], c[1], min(1.0, c[3] / self.sizes[t]))
                      for t, c in done)


def fullest_spans(spans: list[tuple[str, int, int, float]], min_covered: float
                  ) -> list[tuple[str, int, int, float]]:
    """Spans that cover enough of their template; where two overlap, the fuller one.

    Licences share much of their wording, so a notice partly matches those of its kin too.
    """
    kept: list[tuple[str, int, int, float]] = []
    fullness = lambda span: (span[3], span[2] - span[1])
    for span in sorted((s for s in spans if s[3] >= min_covered), key=lambda s: (s[1], s[2], s[0])):
        if not kept or span[1] >= kept[-1][2]:
            kept.append(span)
        elif fullness(span) > fullness(kept[-1]):
            kept[-1] = span
    return kept


def license_scan(text: str | Column, templates: list[tuple[str, str]] = TEMPLATES,
                 phrases: dict[str, str] = PHRASES, min_run: int = 4, max_gap: int = 8,
                 min_covered: float = 0.8) -> Column:
    """A struct column: ``n_words``, phrase ``places`` and covered template ``spans``.

    ``min_run`` is the shortest run of template words that counts, ``max_gap`` the
    most document words between two runs of one span, ``min_covered`` the share of
    a template's words that a span must cover.
    """
    automaton = LicenseAutomaton(templates, phrases)

    @F.arrow_udf(SCAN_TYPE)
    def scan(column: pa.Array) -> pa.Array:
        rows = []
        for raw in raw_texts(column):
            sequence = words(raw)
            places, runs = automaton.scan(sequence, min_run)
            spans = fullest_spans(automaton.spans(runs, max_gap), min_covered) if runs else []
            rows.append({
                "n_words": len(sequence),
                "places": [{"label": a, "start": s} for a, s in places],
                "spans": [{"label": a, "start": s, "stop": e, "covered": c}
                          for a, s, e, c in spans]})
        return pa.array(rows, type=_ARROW_TYPE)

    return scan(text)
