"""Finding license text by an exact set-similarity join with templates.

Texts are read as blocks of words that overlap by half, long enough that every
stretch as long as a template lies inside one.  A block matches a template if
it holds at least the threshold's share of the template's distinct words.  All
template words are ordered by how many documents have them, the rarest first.
A matching block must hold one of a template's first few words (prefix filter),
have enough template words at all (length filter), and have enough of them left
after the first shared one (positional filter); only what passes is compared.
Every matching block is reported, overlapping ones as one stretch of text.  Some licenses differ in a word or two, so that
a notice matches the templates of several; the closest of them is marked.

Short phrases are templates that must be there whole, word after word; every
place of one is reported.  Letters A-Z are lower-cased and all other ASCII
signs separate words.  Whole texts are read; a NULL text has no words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of license notices, and the label of each license.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general "
    "public license as published by the free software foundation": "agpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
    "public license as published by the free software foundation": "lgpl",
    "this work is licensed under a creative commons attribution international license": "cc-by",
    "this work is licensed under a creative commons attribution sharealike international license": "cc-by-sa",
    "this work is licensed under a creative commons attribution noderivatives international license": "cc-by-nd",
    "this work is licensed under a creative commons attribution noncommercial international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial sharealike international license":
        "cc-by-nc-sa",
    "this work is licensed under a creative commons attribution noncommercial noderivatives international license":
        "cc-by-nc-nd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "epl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
}
#: Share of a template's distinct words that a block must hold.
THRESHOLD = 0.8

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_BLANKS = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
SCAN = "n_words long, places array<struct<label:string,word:long>>, matches array<struct<label:string,word:long,end_word:long,share:double,closest:boolean>>"


def _words(text: bytes | None) -> list[bytes]:
    return text.lower().translate(_TO_BLANKS).split(b" ") if text else []


def _split(text: bytes | None) -> list[bytes]:
    return [w for w in _words(text) if w]


def word_frequencies(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """Documents of ``docs`` that have each word of the templates; one number
    per template word reaches the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(vocabulary.intersection(_words(text)))
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    counts = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "word binary, n long")
    known = dict.fromkeys(vocabulary, 0)
    return known | {bytes(r["word"]): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class TemplateIndex:
    """The templates' words in one order, and which templates begin with each."""

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, str], frequencies: Mapping[bytes, int],
                 threshold: float = THRESHOLD):
        self._rank = {w: (n, w) for w, n in frequencies.items()}
        self._phrases: dict[bytes, list] = {}
        for text, label in phrases.items():
            words = text.encode().split()
            rarest = min(words, key=self._rank.__getitem__)
            self._phrases.setdefault(rarest, []).append((words.index(rarest), words, label))
        self._threshold = threshold
        self._templates: dict[bytes, list] = {}
        longest = 1
        for text, label in templates.items():
            words = text.encode().split()
            longest = max(longest, len(words))
            ordered = sorted(set(words), key=self._rank.__getitem__)
            needed = ceil(threshold * len(ordered))
            for place, word in enumerate(ordered[:len(ordered) - needed + 1]):
                self._templates.setdefault(word, []).append((place, frozenset(ordered), needed, label))
        self._half = longest + longest // 4
        self._first = frozenset(self._phrases) | frozenset(self._templates)

    def _places(self, words: list[bytes], present: frozenset[bytes]) -> list[tuple[str, int]]:
        found = []
        for rarest in present & self._phrases.keys():
            at = -1
            for _ in range(words.count(rarest)):
                at = words.index(rarest, at + 1)
                for offset, phrase, label in self._phrases[rarest]:
                    if at >= offset and words[at - offset:at - offset + len(phrase)] == phrase:
                        found.append((label, at - offset))
        return sorted(found, key=lambda f: f[1])

    def _compare(self, held: list[bytes]) -> dict[tuple[str, frozenset], tuple[float, int]]:
        """The templates that a block with these words matches: the share of the
        template's words that it holds, and their number."""
        found = {}
        for position, word in enumerate(held):
            for place, template, needed, label in self._templates.get(word, ()):
                if (label, template) in found or min(len(template) - place, len(held) - position) < needed:
                    continue
                shared = len(template.intersection(held))
                if shared >= needed:
                    found[label, template] = (shared / len(template), shared)
        return found

    def _matches(self, words: list[bytes], present: frozenset[bytes]) -> list[tuple[str, int, int, float, bool]]:
        """The stretches of blocks that match a template, in order."""
        blocks = set()
        for word in present & self._templates.keys():
            at = -1
            for _ in range(words.count(word)):
                at = words.index(word, at + 1)
                blocks.update((max(0, at // self._half - 1), at // self._half))
        stretches: list[list] = []  # label, template, first block, last block, closeness
        latest: dict[tuple[str, frozenset], list] = {}
        for block in sorted(blocks):
            start = block * self._half
            held = sorted(self._rank.keys() & words[start:start + 2 * self._half], key=self._rank.__getitem__)
            for key, closeness in self._compare(held).items():
                if key in latest and latest[key][3] >= block - 1:
                    latest[key][3:] = block, max(latest[key][4], closeness)
                else:
                    latest[key] = [*key, block, block, closeness]
                    stretches.append(latest[key])
        stretches.sort(key=lambda s: (s[2], s[0]))
        return [
            (label, first * self._half, min((last + 2) * self._half, len(words)), closeness[0], not beaten)
            for (label, _, first, last, closeness), beaten in zip(stretches, self._beaten(stretches))
        ]

    def _beaten(self, stretches: list[list]) -> list[bool]:
        """Whether another wording of nearly the same notice is closer to the
        text of each stretch.  ``stretches`` are in order of their first block."""
        beaten, open_ones = [False] * len(stretches), []
        for i, (_, template, first, _, closeness) in enumerate(stretches):
            open_ones = [j for j in open_ones if stretches[j][3] >= first - 1]
            for j in open_ones:
                _, other, _, _, others = stretches[j]
                if len(template & other) >= self._threshold * max(len(template), len(other)):
                    beaten[i] |= others > closeness
                    beaten[j] |= closeness > others
            open_ones.append(i)
        return beaten

    def scan(self, text: bytes | None) -> tuple[int, list, list]:
        words = _split(text)
        present = self._first.intersection(words)
        return len(words), self._places(words, present), self._matches(words, present) if present else []


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
    threshold: float = THRESHOLD, name: str = "licenses",
) -> DataFrame:
    """``docs`` with the struct ``name``: the text's number of words, the places
    of phrases in order of their first word, and every stretch of blocks
    that match a template: its first word and the one behind its last, the most
    of the template's words that a block has, as a share, and whether that
    template is the closest of those with nearly the same words.  Two such
    notices side by side count as the closer one."""
    vocabulary = frozenset(w for t in (*phrases, *templates) for w in t.encode().split())
    index = TemplateIndex(phrases, templates, word_frequencies(docs, vocabulary), threshold)

    @F.pandas_udf(SCAN)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = [index.scan(t) for t in texts]
        return pd.DataFrame({
            "n_words": [n for n, _, _ in rows],
            "places": [[{"label": a, "word": b} for a, b in p] for _, p, _ in rows],
            "matches": [
                [{"label": a, "word": b, "end_word": c, "share": d, "closest": e} for a, b, c, d, e in m]
                for _, _, m in rows],
        })

    return docs.withColumn(name, scan(F.col("text").cast("binary")))
