"""License statements in texts, by an exact set-similarity join of text blocks with templates.

A document's words are read in overlapping blocks. A template matches a block that
holds at least the asked share of its distinct words. Words are ordered from rare
to common by their count in the whole corpus. A block can only match if it holds
one of a template's rarest words (prefix filter), is long enough (length filter),
and has enough of the template's words left after the first shared one (positional
filter); what passes is counted exactly, so no match is lost.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.runtime import load_table

WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """Words of ``text`` with A-Z in lower case, as UTF-8: digits, letters and all beyond ASCII."""
    return WORDS.findall((text or "").encode().lower())


@dataclass(frozen=True)
class Template:
    """A statement that marks a license. A phrase must stand word by word; a notice may be worded freely.

    With ``exact``, the Creative Commons license named there must be that of the label.
    """

    label: str
    text: str
    phrase: bool = False
    exact: bool = False


#: Creative Commons licenses as texts name them, such as "cc by nc" or "attribution non commercial".
NAMED = re.compile(rb"(?<!\S)((?:cc|commons) )?((?:(?:by|attribution|nc|non ?commercial|sa|share ?alike|nd|no ?deriv(?:s|atives|ative works)?)"
                   rb"(?!\S) ?)+)")
ELEMENTS = (("nc", re.compile(rb"nc|commercial")), ("nd", re.compile(rb"nd|deriv")), ("sa", re.compile(rb"sa|alike")))


def named_licenses(words: list[bytes], start: int, stop: int) -> set[str]:
    """Labels of the Creative Commons licenses whose names lie in ``words[start:stop]`` or reach into it.

    A "by" or "sa" of its own needs "cc" before it.
    """
    joined = lambda a, b: b"".join(word + b" " for word in words[a:b])
    before, held, found = joined(max(0, start - 8), start), joined(start, stop), set()
    for match in NAMED.finditer(before + held + joined(stop, stop + 8)):
        prefix, name = match.groups()
        if match.end() <= len(before) or match.start() >= len(before + held):
            continue
        parts = [part for part, pattern in ELEMENTS if pattern.search(name)]
        if prefix or parts and re.match(rb"by|attribution", name):
            found.add("-".join(("cc-by", *parts)))
    return found


CC_LABELS = ("cc-by", "cc-by-sa", "cc-by-nd", "cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd")

# Names of licenses, then usual wordings of their notices.
TEMPLATES = (
    Template("mit", "mit license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("gpl", "general public license", phrase=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Template("apache", "you may not use this file except in compliance with the license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    *(Template(label, f"licensed under {label.replace('-', ' ')} 4 0", exact=True) for label in CC_LABELS),
    *(Template(label, "licensed under a creative commons attribution license", exact=True) for label in CC_LABELS),
)

MATCHES = "array<struct<label: string, phrase: boolean, start: bigint, containment: double>>"


class TemplateIndex:
    """Templates by their rarest words."""

    def __init__(self, templates: tuple[Template, ...], counts: dict[bytes, int], threshold: float):
        self.templates, self.prefix = templates, defaultdict(list)
        self.ordered, self.needed, self.sequence = [], [], []
        for number, template in enumerate(templates):
            words = words_of(template.text)
            ordered = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
            needed = len(ordered) if template.phrase else math.ceil(threshold * len(ordered) - 1e-9)
            self.sequence.append(words)
            self.ordered.append(ordered)
            self.needed.append(needed)
            for position, word in enumerate(ordered[:len(ordered) - needed + 1]):
                self.prefix[word].append((number, position))
        self.stride = max(len(w) for w in self.sequence)

    def matches(self, words: list[bytes]) -> list[tuple[str, bool, int, float]]:
        """Label, phrase or not, start and containment of every match, in order."""
        if self.prefix.keys().isdisjoint(words):
            return []
        first: dict[tuple[int, int], int] = {}
        for at, word in enumerate(words):
            for number, position in self.prefix.get(word, ()):
                for block in {max(0, at // self.stride - 1), at // self.stride}:
                    first[block, number] = min(position, first.get((block, number), position))
        found = set()
        for (block, number), position in first.items():
            start = block * self.stride
            held, ordered, needed = words[start:start + 2 * self.stride], self.ordered[number], self.needed[number]
            if len(held) < needed or len(ordered) - position < needed:
                continue
            template, shared = self.templates[number], len(set(held).intersection(ordered))
            if shared < needed:
                continue
            if template.exact and template.label not in named_licenses(words, start, start + len(held)):
                continue
            if template.phrase:
                phrase = self.sequence[number]
                found |= {(template.label, True, start + i, 1.0) for i in range(len(held) - len(phrase) + 1)
                          if held[i:i + len(phrase)] == phrase}
            else:
                found.add((template.label, False, start, shared / len(ordered)))
        return sorted(found, key=lambda m: (m[2], m))


def template_word_counts(texts: DataFrame, templates: tuple[Template, ...]) -> dict[bytes, int]:
    """How often each word of the templates stands in all of ``texts``."""
    asked = {w for t in templates for w in words_of(t.text)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                if not asked.isdisjoint(words):
                    counts.update(w for w in words if w in asked)
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64())})

    totals = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in totals.collect()}  # a row for each word of the templates


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Return doc_id, ``n_words`` and ``matches`` for every row of ``docs`` (doc_id, text).

    A match has its template's label, whether it is a phrase, its first word (for
    a notice, that of its block) and the share of the template's words found. A
    null text counts as empty. Other columns are left out.
    """
    index = TemplateIndex(templates, template_word_counts(docs.select("text"), templates), threshold)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("containment", pa.float64())]))
        names = ("label", "phrase", "start", "containment")
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                counts.append(len(words))
                found.append([dict(zip(names, m)) for m in index.matches(words)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, kind)], names=["doc_id", "n_words", "matches"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, n_words long, matches {MATCHES}")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the places of the license names that stand in it."""
    scanned = scan_licenses(load_table(spark, data_dir, "documents"))
    phrases = F.filter("matches", lambda m: m["phrase"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")
    starts = F.transform(phrases, lambda m: m["start"])
    return scanned.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"))
