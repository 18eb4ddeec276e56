"""Which words set a source apart, and how far the sources of a language differ.

Terms are counted by 64-bit digests; only these are shuffled. Texts are read again
for the digests that are kept. There the smallest and the largest text of a digest
tell whether different terms share it; such digests are split by text. All
arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlab.llm.tables import stored
from stationlab.runtime import bounded_broadcast, load_table

#: A-Z become a-z; letters and all bytes beyond ASCII stay, anything else parts terms.
PARTED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Bytes of a text that are parted at once, and different terms that a task holds before it passes them on.
PIECE, HELD = 1 << 20, 600_000
#: Digests are first looked up in a bitmap of this many bits (2 MB), by their last bits.
SLOTS = 1 << 24

def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, about a megabyte of text at a time."""
    parted, start = text.translate(PARTED), 0
    while start < len(parted):
        end = parted.find(b" ", start + PIECE)
        end = len(parted) if end < 0 else end
        yield parted[start:end].split()
        start = end


def digests_of(terms: list[bytes], bits: int) -> np.ndarray:
    import xxhash

    mask = 2**bits - 1
    return np.fromiter((xxhash.xxh3_64_intdigest(t) & mask for t in terms), np.uint64, len(terms))


def term_counts(docs: DataFrame, digest_bits: int, wanted: np.ndarray | None = None) -> DataFrame:
    """Occurrences and documents of each term by language and source, added up within a task as far as they fit.

    With ``wanted``, a flag for each slot, only terms whose digest is in a wanted
    slot come out, with their texts; without it, all terms, as digests alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, size = defaultdict(lambda: (Counter(), Counter())), 0

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, docs) in groups.items():
                terms = list(docs)
                digests = digests_of(terms, digest_bits)
                if wanted is not None:
                    used = np.flatnonzero(wanted[digests & np.uint64(SLOTS - 1)])
                    terms, digests = [terms[i] for i in used], digests[used]
                n, same = len(terms), pa.array(np.zeros(len(terms), np.int32))
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang]).take(same), "source": pa.array([source]).take(same), "digest": pa.array(digests.view(np.int64)),
                    "term": pa.nulls(n, pa.binary()) if wanted is None else pa.array(terms, pa.binary()),
                    "count": np.fromiter(map(counts.__getitem__, terms), np.int64, n), "docs": np.fromiter(map(docs.__getitem__, terms), np.int64, n)})

        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                counts, holders = groups[lang.as_py(), source.as_py()]
                before, seen = len(holders), set()
                for terms in pieces(text.as_py()):
                    counts.update(terms)
                    seen.update(terms)
                holders.update(seen)
                size += len(holders) - before
                if size > HELD:
                    yield from counted()
                    groups.clear()
                    size = 0
        yield from counted()

    return (docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "lang string, source string, digest long, term binary, count long, docs long"))


def term_texts(docs: DataFrame, digest_bits: int, wanted: np.ndarray) -> DataFrame:
    """digest and term of all terms whose digest is in a wanted slot, now and then repeated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()

        def found() -> pa.RecordBatch:
            terms = list(seen)
            digests = digests_of(terms, digest_bits)
            used = np.flatnonzero(wanted[digests & np.uint64(SLOTS - 1)])
            return pa.RecordBatch.from_pydict({"digest": digests[used].view(np.int64), "term": pa.array([terms[i] for i in used], pa.binary())})

        for batch in batches:
            for text in batch.column(0):
                for terms in pieces(text.as_py()):
                    seen.update(terms)
                if len(seen) > HELD:
                    yield found()
                    seen.clear()
        yield found()

    return docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "digest long, term binary")


def slots_of(digests: DataFrame) -> np.ndarray:
    """A flag for each slot that one of the digests is in."""
    width = 1 << 15
    parts = (digests.select(F.col("digest").bitwiseAND(F.lit(SLOTS - 1)).alias("slot")).groupBy(F.expr(f"slot div {width}").alias("part"))
             .agg(F.bitmap_construct_agg(F.col("slot") % width).alias("bits")).collect())
    flags = np.zeros(SLOTS, bool)
    for part, bits in parts:
        flags[part * width:(part + 1) * width] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return flags


def by_term(counts: DataFrame, least_docs: int) -> DataFrame:
    """Terms in enough documents of their language, each with its count in every source that has it."""
    by_source = counts.groupBy("lang", "digest", "split", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    return (by_source.groupBy("lang", "digest", "split")
            .agg(F.collect_list(F.struct("source", "count")).alias("sources"), F.sum("count").alias("count"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= least_docs))


def kept_terms(docs: DataFrame, least_docs: int, digest_bits: int) -> DataFrame:
    """lang, term, count and sources (with a count each) of the terms in enough documents of their language."""
    kept = stored(by_term(term_counts(docs, digest_bits).withColumn("split", F.lit(None).cast("binary")), least_docs), "terms")
    texts = stored(term_texts(docs, digest_bits, slots_of(kept)).join(bounded_broadcast(kept.select("digest").distinct()), "digest", "left_semi")
                   .groupBy("digest").agg(F.min("term").alias("low"), F.max("term").alias("high")), "term-texts")
    shared = texts.where("low <> high").select("digest")
    if not shared.isEmpty():
        shared = bounded_broadcast(shared)
        apart = term_counts(docs, digest_bits, slots_of(shared)).join(shared, "digest").withColumn("split", F.col("term"))
        kept = stored(kept.join(shared, "digest", "left_anti").unionByName(by_term(apart, least_docs)), "split-terms")
    return kept.join(texts, "digest").select("lang", F.coalesce("split", "low").cast("string").alias("term"), "count", "sources")


def share(count: str, total: str) -> str:
    """SQL for the billionths that a count, raised by 5, has of a total over v terms that are raised alike."""
    return f"(1 + (1000000000 * cast({count} + 5 as decimal(20, 0))) div ({total} + 5 * v))"


def summed_differences(shares: DataFrame) -> DataFrame:
    """lang, first, second and value: what the shares of two sources differ by, over all terms of the language.

    ``shares`` holds a row for each term: lang, and the share in every source of the language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            widths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            ends, values = np.cumsum(widths), batch.column(1).flatten().to_numpy(zero_copy_only=False)
            for lang in set(langs):
                rows = np.flatnonzero(langs == lang)
                width = widths[rows[0]]
                for some in np.array_split(rows, -(-len(rows) * width // 4_000_000)):
                    table = values[(ends[some] - width)[:, None] + np.arange(width)]
                    for first in range(width):
                        sums = np.abs(table - table[:, first, None]).sum(axis=0)
                        yield pa.RecordBatch.from_pydict({
                            "lang": pa.array([lang] * width, pa.string()), "first": pa.array([first] * width, pa.int32()),
                            "second": pa.array(np.arange(width, dtype=np.int32)), "value": pa.array(sums)})

    parts = shares.mapInArrow(run, "lang string, first int, second int, value long")
    return parts.groupBy("lang", "first", "second").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, digest_bits: int = 64) -> DataFrame:
    """Return lang, source, part, item, value and rank (from 1) for each source of each language.

    ``docs`` has lang, source and text; a null counts as an empty one, other columns
    are left out. Terms are runs of letters and of characters beyond ASCII, whatever
    the case of A-Z. A language keeps the terms in at least ``least_docs`` of its
    documents. A term's share, in billionths, is taken after adding 5 to every
    count. Part ``pair`` compares a source with each other one of its language:
    value is the sum of the differences of all shares, 0 without kept terms. Part ``term`` has
    the ``top_terms`` terms whose share in the source exceeds that in the language
    by most. Ties go to the smaller item. A source without terms is compared, too; an
    empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = kept_terms(rows, least_docs, digest_bits)

    totals = kept.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.count").alias("n"))
    langs = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
             .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("groups"))
             .join(kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("count").alias("total")), "lang", "left"))
    langs = stored(langs, "languages")
    terms = kept.join(bounded_broadcast(langs), "lang")

    every = f"transform(groups, g -> {share('coalesce(try_element_at(map_from_entries(sources), g.source), 0)', 'g.n')})"
    sums = summed_differences(terms.select("lang", F.expr(every).alias("shares")))
    first = langs.select("lang", "groups", F.posexplode("groups").alias("first", "own"))
    pairs = (first.select("lang", "first", F.col("own.source").alias("source"), F.posexplode("groups").alias("second", "other"))
             .where("first <> second").join(sums, ["lang", "first", "second"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"),
                     F.coalesce("value", F.lit(0)).alias("value")))

    own = f"transform(sources, s -> struct(s.source, {share('s.count', 'try_element_at(map_from_entries(groups), s.source)')} as p))"
    more = (terms.select("lang", "term", F.expr(share("count", "total")).alias("q"), F.explode(F.expr(own)).alias("s"))
            .select("lang", "s.source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("s.p") - F.col("q")).alias("value"))
            .where("value > 0"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(more.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of each language, and the terms that set each source apart."""
    return source_divergence(load_table(spark, data_dir, "documents"))
