"""Document fingerprints by consistent weighted sampling.

Each sample draws, for every word, gamma and uniform numbers that depend on the
word alone, and picks one word and a level below its weight (its count in the
text). Two texts pick the same with a probability equal to their generalised
Jaccard similarity, the sum of the smaller weights over the sum of the larger.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlab.llm.tables import stored
from stationlab.runtime import load_table

WORDS = re.compile(r"\w+")
SAMPLES = 128
CHARS_AT_ONCE = 1_500_000
#: Different words of one text that are looked at together; each takes about 2 KB.
WORDS_AT_ONCE = 30_000


def scrambled(x: np.ndarray) -> np.ndarray:
    """Well mixed 64-bit numbers, one for each input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unit(x: np.ndarray, shift: int) -> np.ndarray:
    """Numbers in (0, 1) from 21 bits of ``x``."""
    return (((x >> np.uint64(shift)) & np.uint64(2**21 - 1)).astype(np.float32) + np.float32(0.5)) / np.float32(2**21)


def draws(words: np.ndarray, samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For hashed words and samples: a gamma rate (shape 2), a uniform shift, the logarithm of a gamma height."""
    rate, shift, height = (np.empty((len(words), samples), np.float32) for _ in range(3))
    steps = np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
    for start in range(0, len(words), 256):  # a part that stays in the processor's cache
        part = slice(start, start + 256)
        first = scrambled(words[part, None] + steps)
        second = scrambled(first + np.uint64(0x9E3779B97F4A7C15))
        rate[part] = -np.log(unit(first, 0) * unit(first, 21))
        shift[part] = unit(first, 42)
        height[part] = np.log(-np.log(unit(second, 0) * unit(second, 21)))
    return rate, shift, height


def words_in(text: str) -> Iterable[str]:
    """Lower-cased words; those of a long text one by one, since a list takes many times its memory."""
    text = text.lower()
    return WORDS.findall(text) if len(text) < CHARS_AT_ONCE else (m.group() for m in WORDS.finditer(text))


def fingerprints(texts: list[str], samples: int = SAMPLES, words_at_once: int = WORDS_AT_ONCE) -> np.ndarray:
    """A row of ``samples`` 16-bit picks for each text; all zeros for a text without words.

    A text with more than ``words_at_once`` different words is taken in parts, in the
    order of its words, and keeps its best picks so far. Shorter ones share the
    numbers drawn for their words, up to about three times as many.
    """
    import xxhash

    picks, columns = np.zeros((len(texts), samples), np.uint16), np.arange(samples)
    least = np.full((len(texts), samples), np.inf, np.float32)

    def choose(known: dict[str, int], held: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in known], np.uint64)
        rate, shift, height = draws(hashes, samples)
        once = height - rate * (1 - shift)  # the logarithm that the smallest word is picked by, for a count of 1
        for row, index, weights in held:
            key = once[index]
            more = np.flatnonzero(weights > 1)
            at = index[more]
            levels = np.zeros(key.shape, np.float32)
            levels[more] = np.floor(np.log(weights[more])[:, None] / rate[at] + shift[at])
            key[more] = height[at] - rate[at] * (levels[more] - shift[at] + 1)
            best = key.argmin(axis=0)
            level = levels[best, columns].astype(np.uint64)
            mixed = (hashes[index[best]] + level * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xFF51AFD7ED558CCD)
            lowest = key[best, columns]
            lower = lowest < least[row]
            picks[row, lower], least[row, lower] = (mixed >> np.uint64(48)).astype(np.uint16)[lower], lowest[lower]

    known, held = {}, []
    for row, text in enumerate(texts):
        count = Counter(words_in(text))
        words, weights = iter(count), np.fromiter(count.values(), np.float32, len(count))
        for start in range(0, len(count), words_at_once):
            part = weights[start:start + words_at_once]
            index = np.fromiter((known.setdefault(w, len(known)) for w in islice(words, len(part))), np.int64, len(part))
            held.append((row, index, part))
            if len(part) == words_at_once or len(known) >= 3 * words_at_once:
                choose(known, held)
                known, held = {}, []
    if held:
        choose(known, held)
    return picks


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal picks, row by row: the estimate of the generalised Jaccard similarity."""
    return (a == b).mean(axis=1)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the opening of the ``following`` text."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
          "near_edited double, near_next double")


def compared(ids: list[int], texts: list[str]) -> Iterator[dict[str, list]]:
    """Result columns for each text but the last, which only follows the one before it."""
    start = 0
    while start < len(texts) - 1:
        end, size = start, 0
        while end < len(texts) - 1 and size < CHARS_AT_ONCE:
            size += len(texts[end])
            end += 1
        own = texts[start:end + 1]
        changed = [edited(a, b) for a, b in zip(own, own[1:])]
        picks = fingerprints(own + changed)
        plain, after = picks[:len(own)], picks[len(own):]
        yield {
            "doc_id": ids[start:end],
            "n_chars": [len(t) for t in own[:-1]],
            "edited_sha256": [sha256(t.encode()).hexdigest() for t in changed],
            "fingerprint": [p.astype(">u2").tobytes() for p in plain[:-1]],
            "edited_fingerprint": [p.astype(">u2").tobytes() for p in after],
            "near_edited": likeness(plain[:-1], after),
            "near_next": likeness(plain[:-1], plain[1:]),
        }
        start = end


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, its edited text, and compare it with both and with the next document.

    ``docs`` needs doc_id (bigint) and text; other columns are left out. Documents
    follow each other by doc_id (rows with the same id by text), the first one
    after the last. The edited text ends in the opening of the next document in
    place of its own last quarter. A null text counts as empty; texts without
    words are alike. Null ids come first.

    Rows are dealt over tasks by ranges of doc_id, so a task knows the next text of
    all its rows but the last. First and last texts of all tasks, two for each, are
    matched afterwards.
    """
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    schema = RESULT + ", part int, opening string, closing string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = pa.schema([(n, {"long": pa.int64(), "double": pa.float64(), "int": pa.int32(), "binary": pa.binary()}.get(t, pa.string()))
                            for n, t in (c.split() for c in schema.split(", "))])
        part, ids, texts = TaskContext.get().partitionId(), [], []

        def rows(columns: dict) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns.get(f.name, [None] * n), f.type) for f in target], schema=target)

        for batch in batches:
            if not batch.num_rows:
                continue
            new = batch.column(1).to_pylist()
            if not texts:
                yield rows({"part": [part], "opening": new[:1]})
            ids, texts = ids[-1:] + batch.column(0).to_pylist(), texts[-1:] + new
            for columns in compared(ids, texts):
                yield rows(columns)
        if texts:
            yield rows({"doc_id": ids[-1:], "part": [part], "closing": texts[-1:]})

    results = stored(ordered.mapInArrow(run, schema), "fingerprints")
    openings = results.where("opening is not null").select("part", "opening")
    ring = Window.orderBy("part")
    everything = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = openings.select("part", F.coalesce(F.lead("part").over(ring), F.first("part").over(everything)).alias("next"))
    pairs = (results.where("closing is not null").select("doc_id", "part", "closing").join(after, "part")
             .join(openings.withColumnRenamed("part", "next"), "next").select("doc_id", "closing", "opening"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns)):
                for columns in compared([doc_id, None], [text, following]):
                    yield pa.RecordBatch.from_pydict(columns)

    whole = results.where("part is null").drop("part", "opening", "closing").unionByName(pairs.mapInArrow(close, RESULT))
    # Stored as bytes, fingerprints take half the room.
    return whole.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    return compare_neighbours(load_table(spark, data_dir, "documents"))
