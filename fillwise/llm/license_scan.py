"""Licence notices in texts, found by a positional index of rare words.

Templates of licence notices are indexed by word and position. Of each
template the words that fewest documents contain are its anchors. An anchor in
a text proposes where the template would begin; a beginning that the
template's anchors agree on is a candidate, and the template's key phrase must
stand there word for word. The score is the share of the template's words,
weighted by rarity, that stand in their places.

Document frequencies come from a first pass over all texts; they number as
many as the templates have words.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType

from fillwise.llm.texts import Words, slices, word_hash, words

#: Phrases that name a licence wherever they stand, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Names, titles and sentences of licences that stand word for word wherever the licence is meant.
_EXACT = (
    ("all-rights-reserved", "all rights reserved"),
    ("mit", "the mit license"),
    ("mit", "spdx license identifier mit"),
    ("apache-2", "apache license 2 0"),
    ("apache-2", "spdx license identifier apache 2 0"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("bsd", "2 clause bsd"),
    ("bsd", "3 clause bsd"),
    ("isc", "with or without fee is hereby granted provided that the above copyright notice"),
    ("isc", "the isc license"),
    ("isc", "spdx license identifier isc"),
    ("0bsd", "with or without fee is hereby granted the software is provided as is"),
    ("mpl-2", "mozilla public license version 2 0"),
    ("mpl-2", "spdx license identifier mpl 2 0"),
    ("mpl-1.1", "mozilla public license version 1 1"),
    ("epl-2", "eclipse public license v 2 0"),
    ("epl-2", "eclipse public license version 2 0"),
    ("epl-1", "eclipse public license v1 0"),
    ("boost-1", "boost software license version 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("gfdl", "gnu free documentation license"),
    ("cc0", "cc0 1 0"),
    ("cc0", "creative commons zero"),
    ("cc0", "has waived all copyright and related or neighboring rights"),
)


def _gnu() -> list[tuple[str, str, str]]:
    """File headers, titles and identifiers of the GNU licences."""
    found = []
    for name, kind, versions in (
        ("gpl", "", ("2", "3")), ("lgpl", "lesser ", ("2.1", "3")), ("lgpl", "library ", ("2",)), ("agpl", "affero ", ("3",))
    ):
        for version in versions:
            number, licence = version.replace(".", " "), f"gnu {kind}general public license"
            published = "as published by the free software foundation"
            for notice in (
                f"{licence} {published} either version {number}",
                f"{licence} {published} version {number}",
                f"{licence} version {number}",
                f"{licence} v{number}",
                f"spdx license identifier {name} {number}",
            ):
                found.append((f"{name}-{version}", notice, notice))
    return found


def _creative_commons() -> list[tuple[str, str, str]]:
    """Spelled-out and short names of the Creative Commons licences, with a version or the word license."""
    spelled = {
        "by": ("attribution",),
        "by-sa": ("attribution sharealike", "attribution share alike"),
        "by-nc": ("attribution noncommercial", "attribution non commercial"),
        "by-nd": ("attribution noderivatives", "attribution noderivs", "attribution no derivatives"),
        "by-nc-sa": ("attribution noncommercial sharealike", "attribution non commercial share alike"),
        "by-nc-nd": ("attribution noncommercial noderivatives", "attribution noncommercial noderivs"),
    }
    return [
        (f"cc-{code}", notice, notice)
        for code, names in spelled.items()
        for name in (*(f"creative commons {n}" for n in names), f"cc {code.replace('-', ' ')}")
        for end in ("license", "1 0", "2 0", "2 5", "3 0", "4 0")
        for notice in (f"{name} {end}",)
    ]


#: Licence notices as (label, notice, the key phrase in it), in words as texts are split.
NOTICES = (
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2", "this work is licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    *_gnu(),
    *_creative_commons(),
    *((label, notice, notice) for label, notice in _EXACT),
)
#: Anchors of a template, and how many of them must agree on a place.
ANCHORS = 3
AGREEING = 2

_RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[str, ...]
    key_at: int
    key: tuple[str, ...]


def templates(notices=NOTICES) -> list[Template]:
    found = []
    for label, notice, key in notices:
        own, phrase = tuple(notice.split()), tuple(key.split())
        at = next(i for i in range(len(own)) if own[i : i + len(phrase)] == phrase)
        found.append(Template(label, own, at, phrase))
    return found


def document_frequencies(docs: DataFrame, vocabulary: list[str]) -> tuple[dict[str, int], int]:
    """In how many of all documents each word of ``vocabulary`` stands, and the number of documents."""
    hashes = np.array([word_hash(w) for w in vocabulary], np.uint64)
    order = np.argsort(hashes)
    ranked = hashes[order]

    @arrow_udf(ArrayType(IntegerType()))
    def having(texts: pa.Array) -> pa.Array:
        rows: list[list[int]] = []
        for part in slices(texts):
            found = words(texts[part])
            at = np.minimum(np.searchsorted(ranked, found.hashes), len(ranked) - 1)
            hits = np.flatnonzero(ranked[at] == found.hashes)
            first = np.searchsorted(hits, found.first)
            numbers = order[at[hits]]
            rows += [np.unique(numbers[a:b]).tolist() for a, b in zip(first[:-1], first[1:])]
        return pa.array(rows, pa.list_(pa.int32()))

    # A document counts under -1, so that one pass gives the number of documents too.
    numbers = F.explode(F.concat(having("text"), F.array(F.lit(-1))))
    counts = {r["number"]: r["count"] for r in docs.select(numbers.alias("number")).groupBy("number").count().collect()}
    return {w: counts.get(i, 0) for i, w in enumerate(vocabulary)}, counts.get(-1, 0)


class LicenseIndex:
    """Positional postings of the templates' rare words."""

    def __init__(self, notices: list[Template], phrases: dict[str, str], having: dict[str, int], count: int) -> None:
        self.templates = notices
        self.phrases = [(tuple(p.split()), label) for p, label in phrases.items()]
        self.rarity = {w: float(np.log((count + 1) / (n + 0.5))) for w, n in having.items()}
        self.postings: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, template in enumerate(notices):
            rare = sorted(range(len(template.words)), key=lambda i: (-self.rarity[template.words[i]], i))
            for place in rare[:ANCHORS]:
                self.postings[template.words[place]].append((number, place))
        for number, (phrase, _) in enumerate(self.phrases):  # a phrase is found from its rarest word
            place = max(range(len(phrase)), key=lambda i: self.rarity[phrase[i]])
            self.postings[phrase[place]].append((-1 - number, place))
        self.words = {word_hash(w): w for w in self.postings}
        self.hashes = np.array(sorted(self.words), np.uint64)

    def scan(self, found: Words, row: int, hits: np.ndarray) -> tuple:
        """The result row of one text, whose anchor words stand at ``hits``."""
        begin, end = int(found.first[row]), int(found.first[row + 1])
        votes: dict[tuple[int, int], int] = defaultdict(int)
        base: list[tuple[int, str]] = []

        def stands(phrase: tuple[str, ...], at: int) -> bool:
            return begin <= at and at + len(phrase) <= end and all(
                found.text(at + i) == w.encode() for i, w in enumerate(phrase)
            )

        for hit in hits.tolist():
            for number, place in self.postings[self.words[int(found.hashes[hit])]]:
                if number >= 0:
                    votes[number, hit - place] += 1
                elif stands(self.phrases[-1 - number][0], hit - place):
                    base.append((hit - place - begin, self.phrases[-1 - number][1]))
        labels, score = set(), 0.0
        for (number, start), agreeing in votes.items():
            template = self.templates[number]
            if agreeing >= AGREEING and stands(template.key, start + template.key_at):
                labels.add(template.label)
                in_place = [
                    self.rarity[w]
                    for i, w in enumerate(template.words)
                    if begin <= start + i < end and found.text(start + i) == w.encode()
                ]
                score = max(score, sum(in_place) / sum(self.rarity[w] for w in template.words))
        base_labels = {label for _, label in base}
        starts = [s for s, _ in base]
        return (
            end - begin,
            len(base),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(base_labels)),
            ",".join(sorted(base_labels | labels)),
            min(max(score, 0.5 if base else 0.0), 1.0),
        )

    def column(self, text: Column) -> Column:
        names = [part.split()[0] for part in _RESULT.split(", ")]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

        @arrow_udf(_RESULT)
        def scanned(texts: pa.Array) -> pa.Array:
            rows: list[tuple] = []
            for part in slices(texts):
                found = words(texts[part])
                at = np.minimum(np.searchsorted(self.hashes, found.hashes), len(self.hashes) - 1)
                hits = np.flatnonzero(self.hashes[at] == found.hashes)
                first = np.searchsorted(hits, found.first)
                for row in range(part.stop - part.start):
                    rows.append(self.scan(found, row, hits[first[row] : first[row + 1]]))
            columns = list(zip(*rows)) if rows else [[]] * len(names)
            return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        return scanned(text)


def scan_licenses(docs: DataFrame, notices=NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licence labels of every whole text of ``docs`` (doc_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower
    case; a null text has none. Columns: doc_id, n_words, n_base (places where
    one of ``phrases`` stands), first_word and last_word (the smallest and
    largest start of those, else null), base_labels (of phrases), labels
    (those and the labels of notices), each distinct, sorted and joined by
    commas, and score. A phrase alone scores at least 0.5.
    """
    known = templates(notices)
    vocabulary = sorted({w for t in known for w in t.words} | {w for p in phrases for w in p.split()})
    texts = docs.select("doc_id", "text")
    index = LicenseIndex(known, phrases, *document_frequencies(texts, vocabulary))
    return texts.select("doc_id", index.column(F.col("text")).alias("found")).select("doc_id", "found.*")
