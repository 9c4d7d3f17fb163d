"""Licence notices in texts, found with a suffix automaton of licence wording.

All wordings go into one generalised suffix automaton over words.  A text is
streamed through it once: after each word the automaton knows the longest
run of words ending here that occurs anywhere in a wording (the matching
statistics).  Long matches of one wording that follow each other in the same
order are chained, over small gaps such as a changed name or year, into the
span of text that the wording covers.

The wordings are short notices and every paragraph of the licence texts in
``licence_texts``.  A wording that names its licence counts only where the
name is matched too.  Of wordings that cover the same place, as those of
related licences do, the one with most words there gives the label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import product, takewhile
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.columns import column_function

# Words are runs of digits, letters (A-Z lower-cased) and all characters beyond ASCII.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))

# Short phrases that name a licence; every place where one stands is reported.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

# Parts of Creative Commons licences as they are written out.
CC_PARTS = {"by": ("attribution",), "nc": ("noncommercial", "non commercial"), "sa": ("sharealike", "share alike"),
            "nd": ("noderivatives", "noderivs", "no derivatives")}
CC_NAMES = {f"cc-{kind}": (f"cc {kind.replace('-', ' ')}",
                           *(f"creative commons {' '.join(p)}" for p in product(*(CC_PARTS[k] for k in kind.split("-")))))
            for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")}

# What each licence is called in its notices.
NAMES = {"mit": ("mit license",), "apache": ("apache license",), "gpl": ("gnu general public license",),
         "lgpl": ("gnu lesser general public license",), "agpl": ("gnu affero general public license",),
         "mpl": ("mozilla public license",), "bsd": ("bsd license",), "isc": ("isc license",), **CC_NAMES}

# Short notices of common licences, with the label each one gives.
NOTICES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files to deal in the software without restriction including without limitation the rights to use "
     "copy modify merge publish distribute sublicense and or sell copies of the software", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("you may not use this file except in compliance with the license you may obtain a copy of the license at", "apache"),
    ("this work is licensed under the gnu general public license version 3", "gpl"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
     "license as published by the free software foundation", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met", "bsd"),
    *((f"licensed under {short} 4 0", label) for label, (short, *_) in CC_NAMES.items()),
    *((f"this work is licensed under a {name}", label) for label, (_, *names) in CC_NAMES.items() for name in names),
    *((f"{what} under the {NAMES[label][0]}", label) for what in ("licensed", "released", "distributed")
      for label in ("mit", "apache", "gpl", "lgpl", "agpl", "mpl", "bsd", "isc")),
    *((f"this {what} is free software you can redistribute it and or modify it under the terms of the {NAMES[label][0]} "
       "as published by the free software foundation", label) for what in ("program", "library") for label in ("lgpl", "agpl")),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
)


LEAST_PARAGRAPH = 10  # words


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


@cache
def licence_paragraphs() -> tuple[tuple[str, str], ...]:
    """The paragraphs of the licence texts with their labels, without those that different licences share."""
    labels: dict[str, set[str]] = {}
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        for paragraph in path.read_text().replace("\f", "").split("\n\n"):
            words = words_of(paragraph.encode())
            if len(words) >= LEAST_PARAGRAPH:
                labels.setdefault(b" ".join(words).decode(), set()).add(path.stem.split("-")[0])
    return tuple((wording, *own) for wording, own in labels.items() if len(own) == 1)


def _name_places(wording: list[bytes], label: str) -> list[tuple[int, int]]:
    """Where a wording names its licence, as start and end word."""
    names = [words_of(name.encode()) for name in NAMES.get(label, ())]
    return [(i, i + len(name)) for name in names for i in range(len(wording)) if wording[i:i + len(name)] == name]


@dataclass(frozen=True)
class Span:
    """Words ``start`` to ``end`` (exclusive) of a text that cover the share ``covered`` of a wording."""

    start: int
    end: int
    label: str
    covered: float
    phrase: bool


@dataclass
class _State:
    longest: int
    link: int
    next: dict[bytes, int] = field(default_factory=dict)
    ends: list[tuple[int, int]] = field(default_factory=list)  # wording and position where the words end


class LicenceAutomaton:
    """The generalised suffix automaton of ``phrases`` and ``notices``, each (wording, label).

    A notice counts when chained matches of at least ``least_match`` words
    cover ``least_covered`` of it; ``gap`` is the most words, in text and
    wording, between two matches of a chain.
    """

    def __init__(self, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] | None = None,
                 least_match: int = 3, gap: int = 8, least_covered: float = 0.6):
        notices = (*NOTICES, *licence_paragraphs()) if notices is None else notices
        self.least_match, self.gap, self.least_covered = least_match, gap, least_covered
        self.n_phrases = len(phrases)
        self.labels = [label for _, label in (*phrases, *notices)]
        self.wordings = [words_of(w.encode()) for w, _ in (*phrases, *notices)]
        self.names = [_name_places(w, label) for w, label in zip(self.wordings, self.labels)]
        self.states = [_State(0, -1)]
        for k, wording in enumerate(self.wordings):
            last = 0
            for at, word in enumerate(wording):
                last = self._extend(last, word)
                self.states[last].ends.append((k, at + 1))
        # An end holds for all shorter states on the way up; phrases are kept by the state that spells them.
        for state in sorted(self.states[1:], key=lambda s: -s.longest):
            if state.link > 0:
                self.states[state.link].ends.extend(state.ends)
        self.whole: list[list[tuple[int, int]]] = [[] for _ in self.states]
        for i in sorted(range(1, len(self.states)), key=lambda i: self.states[i].longest):
            self.whole[i] = self._phrases_ending(self.states[i])

    def _extend(self, last: int, word: bytes) -> int:
        states = self.states
        known = states[last].next.get(word)
        if known is not None and states[known].longest == states[last].longest + 1:
            return known
        if known is None:
            new = len(states)
            states.append(_State(states[last].longest + 1, 0))
            at = last
            while at >= 0 and word not in states[at].next:
                states[at].next[word] = new
                at = states[at].link
            if at < 0:
                return new
            known = states[at].next[word]
        else:
            new, at = -1, last
        if states[known].longest == states[at].longest + 1:
            target = known
        else:
            target = len(states)
            states.append(_State(states[at].longest + 1, states[known].link, dict(states[known].next)))
            while at >= 0 and states[at].next.get(word) == known:
                states[at].next[word] = target
                at = states[at].link
            states[known].link = target
        if new < 0:
            return target
        states[new].link = target
        return new

    def _phrases_ending(self, state: _State) -> list[tuple[int, int]]:
        """Phrases (number and length) that are a suffix of what the state spells; shorter states come first."""
        own = {(k, at) for k, at in state.ends if k < self.n_phrases and at == len(self.wordings[k]) and at <= state.longest}
        return sorted(own.union(self.whole[state.link]))

    def matches(self, words: Sequence[bytes]) -> tuple[list[Span], list[tuple[int, int, int]]]:
        """Whole phrases, and the matches (end in text, length, state) that no longer match contains."""
        states, whole, least = self.states, self.whole, self.least_match
        phrases, found = [], []
        state = length = 0
        step = start = states[0].next.get
        for i, word in enumerate(words):
            to = step(word)
            if to is None:
                if not state:
                    continue
                if length >= least:
                    found.append((i, length, state))
                while to is None and state:
                    state = states[state].link
                    to = states[state].next.get(word)
                if to is None:
                    length, step = 0, start
                    continue
                length = states[state].longest
            state = to
            step = states[state].next.get
            length += 1
            for k, size in whole[state]:
                if size <= length:
                    phrases.append(Span(i + 1 - size, i + 1, self.labels[k], 1.0, True))
        if length >= least:
            found.append((len(words), length, state))
        return phrases, found

    def scan(self, words: Sequence[bytes]) -> list[Span]:
        """Every phrase and every covered notice of a text, by start."""
        spans, found = self.matches(words)
        # Wording: chains of [start, end, position in wording, words matched, whether the licence's name is matched].
        chains: dict[int, list[list[int]]] = {}
        for end, length, state in found:
            for k, at in set(self.states[state].ends):
                if k < self.n_phrases:
                    continue
                size = min(length, at)
                named = not self.names[k] or any(at - size <= a and b <= at for a, b in self.names[k])
                own = chains.setdefault(k, [])
                # Chains are kept by their end, so those in reach are the last ones.
                reach = takewhile(lambda c: end - c[1] <= self.gap + size, reversed(own))
                best = max((c for c in reach if c[2] < at <= c[2] + self.gap + size), key=lambda c: c[3], default=None)
                if best:
                    new = min(size, end - best[1], at - best[2])
                    own.append([best[0], end, at, best[3] + new, named or best[4]])
                else:
                    own.append([end - size, end, at, size, named])
        covered = []
        for k, own in chains.items():
            reached = -1
            for start, end, _, matched, named in sorted(own, key=lambda c: (c[0], -c[3])):
                share = matched / len(self.wordings[k])
                if named and share >= self.least_covered and start >= reached:
                    covered.append((-matched, -share, start, end, k))
                    reached = end
        taken = bytearray(len(words))
        for _, share, start, end, k in sorted(covered):
            if not any(taken[start:end]):
                taken[start:end] = b"\1" * (end - start)
                spans.append(Span(start, end, self.labels[k], min(1.0, -share), False))
        return sorted(spans, key=lambda s: (s.start, s.end, s.label))


SPANS = "array<struct<start: long, end: long, label: string, covered: double, phrase: boolean>>"


def _scanned(automaton: LicenceAutomaton):
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()).to_pylist():
            words = words_of(text or b"")
            rows.append({"n_words": len(words), "spans": [vars(s) for s in automaton.scan(words)]})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()),
                          ("covered", pa.float64()), ("phrase", pa.bool_())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span))]))
    return column_function(run, f"struct<n_words: long, spans: {SPANS}>")


def licence_spans(docs: DataFrame, automaton: LicenceAutomaton | None = None) -> DataFrame:
    """Per document ``n_words`` and ``spans``: start and end word, label, covered share, whether a naming phrase.

    Every row of ``docs`` gives a row.  NULL and empty texts have no words;
    repeated notices give a span each.
    """
    return (docs.select("doc_id", _scanned(automaton or LicenceAutomaton())("text").alias("s"))
            .select("doc_id", "s.*"))


def licence_report(docs: DataFrame, automaton: LicenceAutomaton | None = None) -> DataFrame:
    """Per document the naming phrases and all licences found.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    naming phrases alone; ``labels`` holds those of the notices too.
    ``score`` is the largest share of a wording that the text covers.
    """
    base = F.filter("spans", lambda s: s["phrase"])
    starts = F.transform(base, lambda s: s["start"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return licence_spans(docs, automaton).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"))
