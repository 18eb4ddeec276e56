"""Near-duplicate texts: a Jaccard join over runs of five words with Bayesian pruning.

Texts with the same set of runs are copies and take part once. Bands of MinHash
values bring texts together that may be similar, in groups that are joined up and
compared pair by pair: MinHash values are compared a few at a time, and a pair is
dropped as soon as the posterior probability that it reaches the threshold falls
below a tolerance. What is left is compared exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlab.llm.components import connected_components
from stationlab.llm.tables import row_key, stored
from stationlab.runtime import load_table

RUN = 5
BANDS, ROWS = 25, 4
STEP = 20
#: Texts compared with each other in one piece of work.
BLOCK = 1000
#: Runs of other texts that are looked up together.
RUNS_AT_ONCE = 500_000
#: Words whose hashes a task remembers.
KNOWN_WORDS = 50_000
#: Characters of a text that are split into words together.
SLICE = 1_000_000
SPACE = re.compile(r"\s")


def word_lists(text: str, size: int = SLICE) -> Iterator[list[str]]:
    """The lower-case words of a text, a slice at a time; slices end at white space."""
    start = 0
    while start < len(text):
        gap = SPACE.search(text, start + size)
        end = gap.start() if gap else len(text)
        yield text[start:end].lower().split()
        start = end


class Shingler:
    """Hashed runs of words, and MinHash values, of texts; remembers the hashes of words."""

    def __init__(self) -> None:
        import xxhash

        self.hash, self.known = xxhash.xxh3_64_intdigest, {}
        numbers = np.random.default_rng(20).integers(0, 2**63, 2 * BANDS * ROWS + RUN + BANDS * ROWS, np.uint64)
        self.factors = numbers[:BANDS * ROWS].astype(np.uint32) | np.uint32(1)
        self.shifts = numbers[BANDS * ROWS:2 * BANDS * ROWS].astype(np.uint32)
        self.places = numbers[2 * BANDS * ROWS:][:RUN] | np.uint64(1)
        self.mixers = (numbers[-BANDS * ROWS:] | np.uint64(1)).reshape(BANDS, ROWS)

    def runs(self, text: str | None) -> np.ndarray:
        """Sorted hashes of the distinct runs; a text of fewer than five words has one run, one of none has none."""
        parts = [np.zeros(0, np.uint64)]
        for words in word_lists(text or ""):
            if len(self.known) > KNOWN_WORDS:
                self.known = {}
            for word in set(words).difference(self.known):
                self.known[word] = self.hash(word)
            parts.append(np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words)))
        hashes = np.concatenate(parts)
        if not len(hashes):
            return hashes
        n, length = max(1, len(hashes) - RUN + 1), min(RUN, len(hashes))
        mixed = np.zeros(n, np.uint64)
        for i in range(length):
            mixed = (mixed ^ (mixed >> np.uint64(29))) + hashes[i:i + n] * self.places[i]
        return np.unique(mixed ^ (mixed >> np.uint64(32)))

    def minhash(self, runs: np.ndarray) -> np.ndarray:
        """The smallest value of the runs under each of 100 orders; the largest number for a text without runs."""
        least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
        short = runs.astype(np.uint32)
        for start in range(0, len(short), 1024):
            least = np.minimum(least, (short[start:start + 1024, None] * self.factors + self.shifts).min(axis=0))
        return least

    def bands(self, least: np.ndarray) -> np.ndarray:
        mixed = (least.reshape(BANDS, ROWS).astype(np.uint64) * self.mixers).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)
        return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """After 20, 40, ... compared values: the fewest equal ones with which a pair may still reach the threshold.

    With a uniform prior, the similarity after m equal ones of n has a beta
    distribution; its part from the threshold on must not be below the tolerance.
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    bounds = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(x) + (n - m) * np.log1p(-x)
            density = np.exp(log - log.max())
            if density[x >= threshold].sum() >= tolerance * density.sum():
                break
        bounds.append(m)
    return bounds


def similar_texts(runs: list[np.ndarray], least: np.ndarray, first: range, second: range, threshold: float,
                  bounds: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Each text in ``first`` with the later ones in ``second`` whose runs reach the Jaccard threshold, if any."""
    _, ids = np.unique(np.concatenate(runs), return_inverse=True)
    ids = np.split(ids, np.cumsum([len(r) for r in runs])[:-1])
    sizes, held = np.array([len(r) for r in runs]), np.zeros(sum(map(len, runs)) + 1, bool)
    least = np.ascontiguousarray(least.T)
    for i in first:
        others = np.arange(max(i + 1, second.start), second.stop)
        ratio = np.minimum(sizes[others], sizes[i]) / np.maximum(np.maximum(sizes[others], sizes[i]), 1)
        others = others[ratio >= threshold]
        equal = np.zeros(len(others), np.int64)
        for step, bound in enumerate(bounds):
            part = slice(step * STEP, (step + 1) * STEP)
            equal += (least[part][:, others] == least[part, i, None]).sum(axis=0, dtype=np.uint8)
            others, equal = others[equal >= bound], equal[equal >= bound]
        held[ids[i]] = True
        found = []
        for some in np.split(others, np.flatnonzero(np.diff(np.cumsum(sizes[others]) // RUNS_AT_ONCE)) + 1):
            if len(some):
                starts = np.cumsum(sizes[some]) - sizes[some]
                shared = np.add.reduceat(held[np.concatenate([ids[j] for j in some])], starts, dtype=np.int64)
                found.append(some[shared >= threshold * (sizes[i] + sizes[some] - shared) - 1e-9])
        held[ids[i]] = False
        if sum(map(len, found)):
            yield i, np.concatenate(found)


def near_duplicates(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6, block: int = BLOCK) -> DataFrame:
    """Return row_key, doc_id, root, class_id and n_links for every row of ``docs`` (doc_id, text).

    A class holds the rows that links join up, directly or not. ``root`` tells
    classes apart; ``class_id``, the smallest doc_id, only does if ids are unique
    and not null. ``n_links`` counts the other
    rows whose similarity reaches the threshold, copies included. Words are parted
    by white space, whatever their case. A text of fewer than five words is one run;
    texts without words, nulls included, are copies of each other. Other columns
    are left out.
    """
    keyed = docs.select(row_key().alias("row_key"), "doc_id", "text")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets, bands = [], []
            for text in batch.column(2):
                runs = shingler.runs(text.as_py())
                sets.append(blake2b(runs.tobytes(), digest_size=16).digest())
                bands.append(shingler.bands(shingler.minhash(runs)))
            lists = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS,
                                             np.concatenate(bands) if bands else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.binary()), lists],
                                             names=["row_key", "doc_id", "node", "bands"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(keyed.mapInArrow(summarise, f"row_key binary, doc_id {id_type}, node binary, bands array<long>"), "texts")
    nodes = rows.groupBy("node").agg(F.count("*").alias("copies"), F.min("row_key").alias("row_key"), F.min("bands").alias("bands"))

    # Texts that share a band are linked to the smallest of them, and so to each other.
    members = nodes.select("node", F.explode("bands").alias("band"))
    centres = members.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    maybe = connected_components(members.join(centres, "band").select(F.col("node").alias("a"), "b"), "candidates")
    groups = maybe.union(maybe.select(F.col("root").alias("node"), "root").distinct())

    # A large group is cut into blocks, and each pair of blocks is a piece of work.
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("blocks"))
    own = F.pmod(F.hash("node"), F.col("blocks"))
    pieces = (groups.join(blocks, "root").join(nodes.drop("bands"), "node")
              .select("node", "root", "copies", "row_key", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("node", "root", "copies", "row_key", "own",
                      F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    bounds = least_matches(threshold, tolerance)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()

        def result(held: dict[bytes, tuple]) -> pa.RecordBatch:
            """held: by node, whether it is of the higher block, its copies, runs and MinHash values."""
            names = sorted(held, key=lambda n: (held[n][0], n))
            higher, copies, runs, least = zip(*(held[n] for n in names))
            low = len(names) - sum(higher)
            first, second = (range(low), range(low, len(names))) if low < len(names) else (range(low), range(low))
            copies = np.array(copies)
            root, links = np.arange(len(names)), np.zeros(len(names), np.int64)
            for i, others in similar_texts(list(runs), np.array(least), first, second, threshold, bounds):
                links[i] += copies[others].sum()
                links[others] += copies[i]
                joined = np.unique(np.append(root[others], root[i]))
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
            used = np.flatnonzero(links)
            return pa.RecordBatch.from_pydict({
                "a": pa.array([names[i] for i in used], pa.binary()), "b": pa.array([names[root[i]] for i in used], pa.binary()),
                "links": pa.array(links[used], pa.int64())})

        piece, held = None, {}
        for batch in batches:
            # Row by row: as a list, a batch of texts would take several times its own memory.
            for row in zip(*batch.columns):
                *key, node, own, copies, text = (value.as_py() for value in row)
                if key != piece and held:
                    yield result(held)
                    held = {}
                piece = key
                if node not in held:
                    runs = shingler.runs(text)
                    held[node] = own > key[1], copies, runs, shingler.minhash(runs)
        if held:
            yield result(held)

    found = (pieces.join(keyed.select("row_key", "text"), "row_key")
             .select("root", "low", "high", "node", "own", "copies", "text")
             .repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
             .mapInArrow(compare, "a binary, b binary, links long"))
    found = stored(found, "similar-texts")
    classes = connected_components(found.select("a", "b"), "classes")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    described = (nodes.select("node", "copies").join(classes, "node", "left").join(links, "node", "left")
                 .select("node", F.coalesce("root", "node").alias("root"),
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    placed = rows.select("row_key", "doc_id", "node").join(described, "node").drop("node")
    ids = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return placed.join(ids, "root").select("row_key", "doc_id", "root", "class_id", "n_links")


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with a single row of each class of near duplicates, the one with the smallest doc_id.

    A null id comes after all others. Of rows that share that id, the one with the
    smallest row_key stays.
    """
    classes = near_duplicates(docs, **options)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    keep = classes.groupBy("root").agg(first.alias("one")).select(F.col("one.row_key").alias("__key"))
    again = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    return (docs.withColumn("__key", row_key()).join(keep, "__key")
            .withColumn("__again", again).where("__again = 1").select(*docs.columns))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and how many others it is similar to."""
    return near_duplicates(load_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")
