"""License notices in texts, by an exact set-similarity join with license templates.

A text block matches a template when it holds at least a given share of the
template's distinct words.  Blocks are the lines, and, since notices are often
wrapped, all runs of about as many words as the template has, across line
breaks.  Three filters, first on the whole text, leave only few blocks to
verify, and none of them loses a match:

* prefix: with the template's words ordered by how rare they are in the whole
  corpus, a matching block holds one of the rarest few, so blocks without any
  of these are skipped;
* length: a block with fewer distinct words than the threshold asks for is
  skipped;
* position: counting on from the first shared word, a pair is given up as
  soon as the template words that are left cannot reach the threshold.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.words import letter_words

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}
#: Usual wording of license notices.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Released under the MIT License",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
SCHEMA = (
    "doc_id long, n_words long, places array<int>, phrases array<string>, templates array<string>, score double"
)


class TemplateIndex:
    """Templates by their rarest words."""

    def __init__(self, templates: Mapping[str, str], frequency: Mapping[bytes, int], threshold: float) -> None:
        self.words: dict[str, list[bytes]] = {}
        self.needed: dict[str, int] = {}
        #: Words in a block that spans lines: some may be added to a template, as some may be missing.
        self.widths: dict[str, int] = {}
        self.prefixes: dict[bytes, list[tuple[str, int]]] = {}
        for label, text in templates.items():
            words = sorted(set(letter_words(text.encode())), key=lambda w: (frequency.get(w, 0), w))
            self.words[label] = words
            self.widths[label] = math.ceil(len(letter_words(text.encode())) / threshold - 1e-9)
            self.needed[label] = max(1, math.ceil(threshold * len(words) - 1e-9))
            for place, word in enumerate(words[: len(words) - self.needed[label] + 1]):
                self.prefixes.setdefault(word, []).append((label, place))

    def containment(self, block: set[bytes]) -> dict[str, float]:
        """Share of each matching template's words that the block holds."""
        first: dict[str, int] = {}
        for word in self.prefixes.keys() & block:
            for label, place in self.prefixes[word]:
                first[label] = min(place, first.get(label, place))
        out = {}
        for label, place in first.items():
            words, needed = self.words[label], self.needed[label]
            if len(block) < needed or len(words) - place < needed:
                continue
            shared = sum(word in block for word in words[place:])
            if shared >= needed:
                out[label] = shared / len(words)
        return out

    def nearby(self, words: list[bytes], label: str) -> float:
        """Largest share of a template's words in any block of its width, or 0 if that is too little."""
        wanted = set(self.words[label])
        places = [at for at, word in enumerate(words) if word in wanted]
        inside: Counter = Counter()
        first = best = 0
        for at in places:
            inside[words[at]] += 1
            while places[first] <= at - self.widths[label]:
                gone = words[places[first]]
                inside[gone] -= 1
                if not inside[gone]:
                    del inside[gone]
                first += 1
            best = max(best, len(inside))
        return best / len(wanted) if best >= self.needed[label] else 0.0


def _phrase_places(words: list[bytes], phrases: Mapping[str, list[bytes]]) -> list[tuple[int, str]]:
    """Word numbers where a phrase begins, with its label."""
    out = []
    for label, phrase in phrases.items():
        at = -1
        for _ in range(words.count(phrase[0])):
            at = words.index(phrase[0], at + 1)
            if words[at : at + len(phrase)] == phrase:
                out.append((at, label))
    return sorted(out)


def _frequencies(texts: DataFrame, vocabulary: frozenset[bytes]) -> Counter:
    """In how many texts each word of the templates occurs, over the whole corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for raw in batch.column(1):
                seen.update(vocabulary.intersection(letter_words(raw.as_py())))
        columns = [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["word", "n"])

    counts = texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return Counter({bytes(word): n for word, n in counts.collect()})


def find_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.9,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """License phrases and notices in each whole text, a row per row of ``docs``.

    Returns doc_id, n_words, ``places`` (word numbers where a phrase of
    ``PHRASES`` begins, sorted), ``phrases`` (their labels), ``templates``
    (labels of the templates of which some block holds at least ``threshold`` of
    the words) and ``score`` (the largest share held by any block, 1 for a
    phrase, else 0).  Missing and empty texts hold nothing.  ``templates`` are
    few and short by nature: they travel with the job.  Other columns are
    ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    vocabulary = frozenset(word for body in templates.values() for word in letter_words(body.encode()))
    index = TemplateIndex(templates, _frequencies(texts, vocabulary), threshold)
    phrases = {label: letter_words(phrase.encode()) for label, phrase in PHRASES.items()}

    def judge(raw: bytes) -> tuple:
        words = letter_words(raw)
        places = _phrase_places(words, phrases)
        possible = index.containment(set(words))
        best = {label: share for label in possible if (share := index.nearby(words, label))}
        if possible:
            for line in raw.split(b"\n"):
                for label, share in index.containment(set(letter_words(line))).items():
                    best[label] = max(share, best.get(label, 0.0))
        score = 1.0 if places else max(best.values(), default=0.0)
        return len(words), [at for at, _ in places], sorted({label for _, label in places}), sorted(best), score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64())
        names = [column.split()[0] for column in SCHEMA.split(", ")]
        for batch in batches:
            found = [judge(raw.as_py() or b"") for raw in batch.column(1)]
            columns = [pa.array([row[k] for row in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return texts.mapInArrow(run, SCHEMA)
