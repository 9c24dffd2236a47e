"""Licence scans with a suffix automaton over the words of licence notices.

The automaton of all templates reads each text once and knows, at every word,
the longest run of words ending there that also stands in some template (the
matching statistics). Long runs that follow each other in the same template
are chained into spans, so a notice with a changed name or a reflowed
paragraph is still covered.
"""

from __future__ import annotations

from bisect import bisect
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import documents, per_text, words_of

#: Short names that state a licence by themselves, with their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Wording of public licence notices, with their labels.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("mit", "Released under the MIT License"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc", "Licensed under CC BY 4.0"),
    ("cc", "Licensed under CC BY-SA 4.0"),
    ("cc", "Licensed under CC BY-NC 4.0"),
]

SPANS = "n_words long, spans array<struct<label string, phrase boolean, start long, end long, coverage double>>"


@dataclass
class Automaton:
    """Generalised suffix automaton of word sequences."""

    step: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    #: Where each state's words end in the templates: (template, end).
    ends: list[list[tuple[int, int]]] = field(default_factory=lambda: [[]])

    def _state(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.step) - 1

    def _extend(self, last: int, word: bytes) -> int:
        if (to := self.step[last].get(word)) is not None:
            return to if self.length[to] == self.length[last] + 1 else self._clone(last, word, to)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            to = self.step[last][word]
            self.link[new] = to if self.length[to] == self.length[last] + 1 else self._clone(last, word, to)
        return new

    def _clone(self, last: int, word: bytes, to: int) -> int:
        copy = self._state(self.length[last] + 1, dict(self.step[to]), self.link[to])
        self.link[to] = copy
        while last >= 0 and self.step[last].get(word) == to:
            self.step[last][word] = copy
            last = self.link[last]
        return copy

    @classmethod
    def of(cls, sequences: list[list[bytes]]) -> Automaton:
        made = cls()
        for words in sequences:
            last = 0
            for word in words:
                last = made._extend(last, word)
        for k, words in enumerate(sequences):
            at = 0
            for i, word in enumerate(words):
                at = made.step[at][word]
                up = at
                while up > 0:
                    made.ends[up].append((k, i + 1))
                    up = made.link[up]
        return made


def _scanner(templates, phrases, min_run: int, max_gap: int, min_coverage: float):
    labels = [label for label, _ in templates] + list(phrases.values())
    sequences = [words_of(t.encode()) for _, t in templates] + [words_of(p.encode()) for p in phrases]
    first_phrase = len(templates)
    machine = Automaton.of(sequences)
    step, link, length, ends = machine.step, machine.link, machine.length, machine.ends
    #: Phrases that end wherever a state is reached with enough words: its own, and
    #: those of the shorter runs that end there too.
    whole = [[k for k, end in where if k >= first_phrase and end == len(sequences[k]) == size] for where, size in zip(ends, length)]
    for state in sorted(range(1, len(length)), key=length.__getitem__):
        whole[state] += whole[link[state]]
    runs = [[(k, end) for k, end in where if k < first_phrase] for where in ends]

    def scan(text: bytes):
        words = words_of(text)
        spans, chains, notices = [], {}, {}

        def add(end: int, run: int, state: int) -> None:
            """Join a maximal run to the best chain before it, for each place in
            the templates where it stands. Chains stay open for other runs, so a
            stray phrase cannot take a notice's first words."""
            start = end - run
            for k in {k for k, _ in runs[state]}:
                chains[k] = [c for c in chains.get(k, ()) if start - c[1] <= max_gap]
            for k, at in runs[state]:
                best = (start, end, at, run)
                for first, last, reached, covered in chains[k]:
                    new = min(run, end - last, at - reached)
                    if new > 0 and covered + new > best[3]:
                        best = (first, end, at, covered + new)
                chains[k].append(best)
                if best[3] >= min_coverage * len(sequences[k]):
                    notices.setdefault(k, []).append(best)

        state = run = 0
        for i, word in enumerate(words):
            if (to := step[state].get(word)) is None:
                if not run:
                    continue
                if run >= min_run:
                    add(i, run, state)
                while state > 0 and word not in step[state]:
                    state = link[state]
                run = length[state]
                if (to := step[state].get(word)) is None:
                    continue
            state, run = to, run + 1
            for k in whole[state]:
                if run >= len(sequences[k]):
                    spans.append((labels[k], True, i + 1 - len(sequences[k]), i + 1, 1.0))
        if run >= min_run:
            add(len(words), run, state)
        for k, found in notices.items():
            taken: list[tuple[int, int]] = []  # spans of this template, in order
            for start, end, _, covered in sorted(found, key=lambda c: (-c[3], c[1] - c[0], c[0])):
                at = bisect(taken, (start, end))
                if (at and taken[at - 1][1] > start) or (at < len(taken) and taken[at][0] < end):
                    continue
                taken.insert(at, (start, end))
                spans.append((labels[k], False, start, end, covered / len(sequences[k])))
        spans.sort(key=lambda s: (s[2], s[3], s[0], s[1]))
        return len(words), [dict(zip(("label", "phrase", "start", "end", "coverage"), s)) for s in spans]

    return lambda texts: map(scan, texts)


def scan_licences(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    min_run: int = 3,
    max_gap: int = 8,
    min_coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence notices in every text: id, ``n_words`` and ``spans``.

    A span holds its label, first word and end word (exclusive, from 0), the
    share of the template's words it covers, and whether it is one of the
    ``phrases``, which count wherever all their words stand in a row. Other
    spans chain runs of ``min_run`` or more template words, at most
    ``max_gap`` words apart, and count from ``min_coverage`` on.

    Null and empty texts have no words and no spans; repeated rows are
    scanned each for itself; an empty table gives an empty result.
    """
    return per_text(
        docs, SPANS, lambda: _scanner(templates, phrases, min_run, max_gap, min_coverage), id_col, text_col
    )


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences each document names: places and labels of plain licence
    names, labels of all notices found, and the best coverage as score."""
    base = F.filter("spans", lambda s: s["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["start"])
    return scan_licences(documents(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
        "spans",
    )
