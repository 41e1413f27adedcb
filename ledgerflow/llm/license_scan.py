"""Finds licences named or quoted in documents, by a positional index of rare words.

Every licence notice is a template: words in order. An index holds, for each
template, its rarest words in the corpus (those of highest inverse document
frequency) with their places. A document's rare licence words are looked up there,
and each gives the place at which the template would begin. A template is a
candidate where several of its rare words agree on that place, a few inserted or
missing words aside. It counts if its key phrases stand there word for word and
enough of its words do too, weighed by their rarity.

Short phrases (:data:`PHRASES`) are templates that count only where they stand word
for word. Their single rarest word is looked up, so every place is found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import Words, slices, utf8, words

# Phrases that name a licence wherever they stand, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class Notice:
    """A licence notice: its words, and the phrases that a copy must hold."""

    label: str
    text: str
    required: tuple[str, ...]


# Standard notices by which files declare their licence.
NOTICES = (
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
           "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
           "sublicense, and/or sell copies of the Software", ("free of charge to any person obtaining a copy", "without restriction")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies", ("with or without fee is hereby granted",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
           ("redistribution and use in source and binary forms",)),
    Notice("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
           "You may obtain a copy of the License at", ("apache license version 2",)),
    Notice("gpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
           "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
           ("gnu general public license", "version 3")),
    Notice("gpl-2", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
           "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
           ("gnu general public license", "version 2")),
    Notice("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
           "published by the Free Software Foundation", ("gnu lesser general public license",)),
    Notice("agpl-3", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the "
           "Free Software Foundation, either version 3 of the License", ("gnu affero general public license",)),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
           "with this file, You can obtain one at", ("mozilla public license v 2",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
           "sell, or distribute this software", ("free and unencumbered software released into the public domain",)),
    Notice("gpl-3", "licensed under the GNU General Public License, version 3", ("gnu general public license version 3",)),
    Notice("gpl-2", "licensed under the GNU General Public License, version 2", ("gnu general public license version 2",)),
    Notice("cc-by-sa", "licensed under CC BY-SA", ("cc by sa",)),
    Notice("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution 4",)),
)

RARE = 6  # words of a notice that the index holds
AGREEING = 2  # of them, how many must agree on a place
DRIFT = 8  # words by which a copy may be shifted within a notice
SHARE = 0.7  # of a notice's words, by rarity, that a copy must have

# Words are runs of digits, a-z and characters beyond ASCII; A-Z count as a-z.
_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[0x30:0x3A] = np.arange(0x30, 0x3A)
_FOLD[0x41:0x5B] = _FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLD[0x80:] = np.arange(0x80, 0x100)


def split_words(texts: pa.Array) -> Words:
    """Hashes of the words of each text, null texts having none."""
    data, at = utf8(texts)
    return words(_FOLD[data], at)


def _hashes(text: str) -> np.ndarray:
    return split_words(pa.array([text])).hashes


def _phrase_places(hashes: np.ndarray, starts: np.ndarray, phrase: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Those of ``starts`` at which the phrase stands, before the text's end in ``ends``."""
    fits = (starts >= 0) & (starts + len(phrase) <= ends)
    starts = starts[fits]
    for k, word in enumerate(phrase):
        starts = starts[hashes[starts + k] == word]
    return starts


class Index:
    """Postings of rare words: which template has the word, and at which place.

    ``rarity`` gives the inverse document frequency of words by hash.
    """

    def __init__(self, rarity: dict[int, float]):
        def weights(ws: np.ndarray) -> np.ndarray:
            return np.array([rarity[int(w)] for w in ws])

        self.phrases = []
        for text, label in PHRASES.items():
            phrase = _hashes(text)
            self.phrases.append((label, phrase, int(np.argmax(weights(phrase)))))
        self.notices, self.postings = [], defaultdict(list)
        for number, notice in enumerate(NOTICES):
            own = _hashes(notice.text)
            distinct, first = np.unique(own, return_index=True)
            weight = weights(distinct)
            for k in np.lexsort((first, -weight))[:RARE]:
                places = np.flatnonzero(own == distinct[k])
                self.postings[int(distinct[k])] += [(number, int(p)) for p in places]
            self.notices.append((notice.label, len(own), distinct, weight / weight.sum(), [_hashes(r) for r in notice.required]))
        self.known = np.array(sorted(self.postings.keys() | {int(p[anchor]) for _, p, anchor in self.phrases}), np.uint64)

    def scan(self, texts: pa.Array) -> list[tuple]:
        """For each text: its words, places of phrases, their first and last, labels of phrases, all labels, score."""
        found = split_words(texts)
        hashes, at = found.hashes, found.at
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        rare = np.flatnonzero(self.known[place] == hashes)
        text_of = np.searchsorted(at, rare, "right") - 1
        starts, labels, scores = defaultdict(list), defaultdict(set), defaultdict(float)
        for label, phrase, anchor in self.phrases:
            mine = hashes[rare] == phrase[anchor]
            begins = rare[mine] - anchor
            inside = begins >= at[text_of[mine]]
            for start in _phrase_places(hashes, begins[inside], phrase, at[text_of[mine][inside] + 1]).tolist():
                text = int(np.searchsorted(at, start, "right")) - 1
                starts[text].append(start - int(at[text]))
                labels[text].add(label)
        named = {text: set(own) for text, own in labels.items()}
        edges = np.flatnonzero(np.diff(text_of, prepend=-1, append=-1)) if len(rare) else [0]
        for first, last in zip(edges[:-1], edges[1:]):
            text = int(text_of[first])
            own = hashes[at[text] : at[text + 1]]
            for label, score in self._notices_in(own, rare[first:last] - at[text]):
                labels[text].add(label)
                scores[text] = max(scores[text], score)
        return [
            (int(n), len(starts[t]), min(starts[t], default=None), max(starts[t], default=None),
             ",".join(sorted(named.get(t, ()))), ",".join(sorted(labels[t])), 1.0 if starts[t] else scores[t])
            for t, n in enumerate(found.counts())
        ]

    def _notices_in(self, hashes: np.ndarray, rare: np.ndarray) -> Iterator[tuple[str, float]]:
        """Notices in one text with their score, given the places of its rare words."""
        begins = defaultdict(list)
        for place, word in zip(rare.tolist(), hashes[rare].tolist()):
            for number, within in self.postings.get(word, ()):
                begins[number].append((place - within, word))
        for number, votes in begins.items():
            label, length, distinct, weight, required = self.notices[number]
            votes.sort()
            held, first, checked = defaultdict(int), 0, -length
            for start, word in votes:
                held[word] += 1
                while votes[first][0] < start - DRIFT:
                    held[votes[first][1]] -= 1
                    if not held[votes[first][1]]:
                        del held[votes[first][1]]
                    first += 1
                if len(held) < AGREEING or start <= checked + DRIFT:
                    continue
                checked = start
                region = hashes[max(0, start - 2 * DRIFT) : start + length + 2 * DRIFT]
                score = float(weight[np.isin(distinct, region)].sum())
                if score >= SHARE and all(self._stands(region, phrase) for phrase in required):
                    yield label, min(score, 1.0)
                    break

    @staticmethod
    def _stands(region: np.ndarray, phrase: np.ndarray) -> bool:
        starts = np.flatnonzero(region == phrase[0])
        return len(_phrase_places(region, starts, phrase, np.full(len(starts), len(region)))) > 0


def build_index(docs: DataFrame, text: str = "text") -> Index:
    """The index, with word rarities counted over all documents.

    Only words of the templates are counted, so the result stays small.
    """
    terms = np.unique(np.concatenate([_hashes(t) for t in [*PHRASES, *(n.text for n in NOTICES), *(r for n in NOTICES for r in n.required)]]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 1, np.int64)  # the last one counts documents
        for batch in batches:
            for first, last in slices(batch.column(0)):
                found = split_words(batch.column(0).slice(first, last - first))
                place = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
                known = np.flatnonzero(terms[place] == found.hashes)
                text_of = np.searchsorted(found.at, known, "right") - 1
                pairs = np.unique(text_of * len(terms) + place[known])
                total[:-1] += np.bincount(pairs % len(terms), minlength=len(terms))
                total[-1] += last - first
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    counts = docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    by_term = {r["term"]: r["n"] for r in counts.collect()}
    documents = by_term.get(len(terms), 0)
    return Index({int(t): float(np.log((documents + 1) / (by_term.get(k, 0) + 1))) + 1e-6 for k, t in enumerate(terms)})


FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(docs: DataFrame, index: Index | None = None, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Licences of every document: ``doc_id`` and the columns of :data:`FOUND`.

    ``n_base`` counts the places of :data:`PHRASES`, ``first_word`` and ``last_word``
    are the first and last of them (null if none). ``score`` is 1 where such a phrase
    stands, else that of the best notice found, or 0. Null and empty texts have no
    words and no licence. Every row is kept, repeated ids too.
    """
    index = index or build_index(docs, text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1)):
                rows = index.scan(batch.column(1).slice(first, last - first))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *columns], ["doc_id", *[c.split()[0] for c in FOUND.split(", ")]])

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(scan, f"doc_id {id_type}, {FOUND}")
