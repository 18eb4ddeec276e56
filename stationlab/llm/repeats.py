"""Byte strings that occur more than once in a corpus, by merging Burrows-Wheeler transforms.

The corpus is dealt by content. Each string of the asked length belongs to the
smallest hash among its short substrings, so equal strings always meet in one
place; strings that follow each other mostly share that hash and travel as one
segment of text. Only segments whose hash occurs more than once are compared.
Segments that occur whole more than once are found by their digests, and equal
strings in one place by a dictionary; the transforms decide on segments that differ.

Where they meet, segments are put in shards. Each shard has its own transform:
for all suffixes in order, the symbol before them. A symbol stands for a quarter
of the asked length, and every byte position starts a suffix. Shards are merged by
refining their interleaving: going through the order found so far and placing
each suffix under the symbol before it gives the order by one more symbol. After
four rounds, suffixes that still share an interval share the whole asked length.
No round sorts suffixes by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.tables import row_key, stored
from stationlab.runtime import load_table

LENGTH = 200
SYMBOLS = 4
#: Different segments of one hash that are kept together; beyond this, each string travels by itself.
TOGETHER = 20_000
SHARD_BYTES = 200_000
PIECE_BYTES = 1_000_000
#: Bytes that are cut into segments together; a longer text is cut slice by slice.
SLICE_BYTES = 250_000
BYTE_VALUES = np.random.default_rng(8).integers(0, 2**63, 256, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on."""
    hashes, size = BYTE_VALUES[data], 1
    while size * 2 <= length:
        hashes = hashes[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + hashes[size:] if len(hashes) > size else hashes[:0]
        size *= 2
    rest = length - size
    if rest and len(hashes) > rest:  # two overlapping parts cover all bytes
        hashes = mixed(hashes[:-rest]) * np.uint64(0xD6E8FEB86659FD93) + hashes[rest:]
    return mixed(hashes) if len(data) >= length else hashes[:0]


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def segments_of(data: np.ndarray, ends: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Text number, first start, count of starts, hash and digest of every segment.

    ``data`` holds texts one after the other, each up to its place in ``ends``. A
    segment may hold equal strings (``itself``) only if its hash goes on after a
    string that begins with it.
    """
    names = ("text", "first", "count", "hash", "digest", "itself")
    part = 1 << max(0, (length // 4).bit_length() - 1)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:max(0, len(data) - length + 1)]
    places = np.flatnonzero(np.arange(len(text)) + length <= ends[text])
    if not len(places):
        return {n: np.zeros(0, bool if n == "itself" else np.int64) for n in names}
    hashes = substring_hashes(data, part)
    least = window_minimum(hashes, length - part + 1)
    leads, least, text = (hashes[:len(least)] == least)[places], least[places], text[places]
    opens = np.ones(len(places), bool)
    opens[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    # No segment has more starts than a string has bytes, so its first and last string cover it.
    since = np.arange(len(places))
    since -= np.maximum.accumulate(np.where(opens, since, 0))
    opens |= since % length == 0
    leads &= ~np.append(opens[1:], True)
    first = np.flatnonzero(opens)
    count = np.diff(np.append(first, len(places)))
    strings = substring_hashes(data, length)
    digest = mixed(strings[places[first]] * np.uint64(3) + mixed(strings[places[first + count - 1]]) + count.astype(np.uint64))
    start = places[first] - np.concatenate([[0], ends])[text[first]]
    return dict(zip(names, (text[first], start, count, least[first].view(np.int64), digest.view(np.int64),
                            np.logical_or.reduceat(leads, first))))


def stable_order(values: np.ndarray) -> np.ndarray:
    """Indexes that sort ``values`` (32 bits at most), equal ones left in order, 16 bits at a time."""
    order = np.argsort(values.astype(np.uint16), kind="stable")
    if len(values) and values.max() >= 2**16:
        order = order[np.argsort((values[order] >> 16).astype(np.uint16), kind="stable")]
    return order


def refined(interleaving: np.ndarray, intervals: np.ndarray, transforms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One round: the shard of each suffix, and its interval, in the order by one more symbol.

    ``transforms`` has the shards' transforms one after the other.
    """
    before = np.empty_like(transforms)
    before[stable_order(interleaving)] = transforms
    order = stable_order(before)
    before, intervals = before[order], intervals[order]
    parted = np.ones(len(order), bool)
    parted[1:] = (before[1:] != before[:-1]) | (intervals[1:] != intervals[:-1])
    return interleaving[order], np.cumsum(parted, dtype=np.int64) - 1


def shard_order(symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Suffixes of one shard by their first four symbols; ``before`` has the suffix one symbol earlier."""
    order = np.arange(len(symbols))
    for _ in range(SYMBOLS):
        earlier = before[order]
        order = earlier[stable_order(symbols[earlier])]
    return order


def repeated_starts(segments: list[bytes], length: int, shard_bytes: int = SHARD_BYTES) -> list[np.ndarray]:
    """For each of the distinct ``segments``, which of its strings of ``length`` bytes occur elsewhere in them."""
    step = length // SYMBOLS
    data = np.frombuffer(b"".join(s + b"\0" for s in segments), np.uint8)
    sizes = np.array([len(s) + 1 for s in segments])
    ends = np.cumsum(sizes)
    begins = ends - sizes
    owner = np.repeat(np.arange(len(segments)), sizes)
    inside = np.arange(len(data)) - begins[owner]
    whole = inside + step < sizes[owner]
    hashes = substring_hashes(data, step)
    symbols = np.zeros(len(data), np.int64)  # 0 ends a text
    _, names = np.unique(hashes[whole[:len(hashes)]], return_inverse=True)
    symbols[whole] = names + 1
    # Before a text's first symbol stands the end of the same row of symbols.
    last = inside + (sizes[owner] - 1 - inside) // step * step
    before = np.where(inside >= step, np.arange(len(data)) - step, begins[owner] + last)
    shard = (begins // shard_bytes)[owner]
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(shard)) + 1, [len(data)]])
    suffixes = np.concatenate([a + shard_order(symbols[a:b], before[a:b] - a) for a, b in zip(cuts, cuts[1:])])
    transforms = symbols[before[suffixes]]
    interleaving, intervals = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts)), np.zeros(len(data), np.int64)
    for _ in range(SYMBOLS):
        interleaving, intervals = refined(interleaving, intervals, transforms)
    merged = np.empty_like(suffixes)
    merged[stable_order(interleaving)] = suffixes
    repeated = np.zeros(len(data), bool)
    repeated[merged] = np.bincount(intervals)[intervals] > 1
    return [repeated[a:b - length] for a, b in zip(begins, ends)]


def stretches(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last index of each run of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return zip(edges[::2].tolist(), (edges[1::2] - 1).tolist())


def repeated_strings(keyed: DataFrame, length: int = LENGTH, together: int = TOGETHER) -> DataFrame:
    """Return row_key and ``starts``, stretches (first, last) of byte positions in a text.

    ``keyed`` has row_key, and text as its last column. At each position of a
    stretch starts a string of ``length`` bytes that also starts elsewhere in the
    table. Texts without one have no row.
    """
    if length < 2 * SYMBOLS or length % SYMBOLS:
        raise ValueError(f"the length must be a multiple of {SYMBOLS}, {2 * SYMBOLS} at least")

    def slices(texts: pa.Array) -> Iterator[tuple[int, int, bytes]]:
        """Row, first byte and bytes of each slice; every string starts in one slice and ends in it."""
        for row, text in enumerate(texts):
            raw = (text.as_py() or "").encode()
            for first in range(0, len(raw) - length + 1, SLICE_BYTES):
                yield row, first, raw[first:first + SLICE_BYTES + length - 1]

    def located(keys: pa.Array, held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        rows, offsets, parts = zip(*held)
        found = segments_of(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]), length)
        return pa.RecordBatch.from_pydict({
            "row_key": keys.take(pa.array(np.array(rows)[found["text"]])),
            "first": (np.array(offsets)[found["text"]] + found["first"]).astype(np.int32),
            "count": found["count"].astype(np.int32), **{n: found[n] for n in ("hash", "digest", "itself")}})

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for one in slices(batch.column(1)):
                held.append(one)
                size += len(one[2])
                if size >= SLICE_BYTES:
                    yield located(batch.column(0), held)
                    held, size = [], 0
            if held:
                yield located(batch.column(0), held)

    spots = stored(keyed.select("row_key", "text").mapInArrow(
        locate, "row_key binary, first int, count int, hash long, digest long, itself boolean"), "segments")
    often = spots.groupBy("hash").agg(F.count("*").alias("n"), F.bool_or("itself").alias("any")).where("n > 1 or any")
    shared = stored(spots.join(often, "hash").select(spots.columns), "shared-segments")
    kinds = shared.groupBy("hash", "digest").agg(
        F.count("*").alias("n"), F.min(F.struct("row_key", "first", "count", "itself")).alias("one"))
    copies = (shared.join(kinds.where("n > 1").select("hash", "digest"), ["hash", "digest"])
              .select("row_key", "first", (F.col("first") + F.col("count") - 1).alias("last")))
    company = kinds.groupBy("hash").agg(F.count("*").alias("kinds"))
    lists = (kinds.join(company, "hash").where("kinds > 1 or n = 1 and one.itself")
             .select("one.*", "hash", (F.col("n") == 1).alias("single"), (F.col("kinds") > together).alias("apart"))
             .groupBy("row_key").agg(F.collect_list(F.struct("first", "count", "hash", "single", "apart")).alias("segments")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("hash", pa.int64()), ("row_key", pa.binary()), ("first", pa.int32()), ("single", pa.bool_()), ("segment", pa.binary())])
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kind.types)], schema=kind)
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for key, text, segments in zip(batch.column("row_key").to_pylist(), batch.column("text"), batch.column("segments")):
                raw = (text.as_py() or "").encode()
                for s in segments.as_py():
                    first, end = s["first"], s["first"] + s["count"] + length - 1
                    if s["apart"]:
                        strings = substring_hashes(np.frombuffer(raw, np.uint8)[first:end], length).view(np.int64).tolist()
                        rows += [(h, key, first + i, s["single"], raw[first + i:first + i + length]) for i, h in enumerate(strings)]
                        size += s["count"] * length
                    else:
                        rows.append((s["hash"], key, first, s["single"], raw[first:end]))
                        size += end - first
                if size > PIECE_BYTES:
                    yield table(rows)
                    rows, size = [], 0
            if rows:
                yield table(rows)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(held: list[tuple], again: set[int]) -> pa.RecordBatch:
            found = []
            for i, ((key, first, single, segment), flags) in enumerate(zip(held, repeated_starts([h[3] for h in held], length))):
                if single:
                    parts = [(0, len(segment) - length)] if i in again else stretches(flags)
                    found += [(key, first + a, first + b) for a, b in parts]
            columns = list(zip(*found)) or [[], [], []]
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())],
                names=["row_key", "first", "last"])

        # Equal strings of a hash are held once: the later ones only say that the first is not alone.
        held, again, known, last, size = [], set(), {}, None, 0
        for batch in batches:
            repeats = []
            for least, key, first, single, segment in zip(*(c.to_pylist() for c in batch.columns)):
                if least != last:
                    last, known = least, {}
                    if size > PIECE_BYTES:
                        yield spans(held, again)
                        held, again, size = [], set(), 0
                if segment in known:
                    again.add(known[segment])
                    if single:
                        repeats.append({"row_key": key, "first": first, "last": first + len(segment) - length})
                else:
                    known[segment] = len(held)
                    held.append((key, first, single, segment))
                    size += len(segment)
            if repeats:
                yield pa.RecordBatch.from_pylist(repeats, pa.schema([("row_key", pa.binary()), ("first", pa.int32()), ("last", pa.int32())]))
        if held:
            yield spans(held, again)

    compared = (keyed.join(lists, "row_key").select(*keyed.columns, "segments")
                .mapInArrow(cut, "hash long, row_key binary, first int, single boolean, segment binary")
                .repartition("hash").sortWithinPartitions("hash")
                .mapInArrow(compare, "row_key binary, first int, last int"))
    return copies.union(compared).groupBy("row_key").agg(F.collect_list(F.struct("first", "last")).alias("starts"))


def with_starts(docs: DataFrame, others: list[str], length: int, together: int) -> DataFrame:
    """Return ``others``, a struct of those columns, text, and ``starts`` of its repeated strings (null without one)."""
    keyed = docs.select(row_key().alias("row_key"), F.struct(*others).alias("others"), "text")
    starts = repeated_strings(keyed, length, together)
    return keyed.join(starts, "row_key", "left")


def outside(raw: bytes, starts: list | None, length: int) -> tuple[bytes, list[list[int]]]:
    """The bytes that no string of ``length`` bytes from ``starts`` covers, and the spans (first byte, end) of the others."""
    spans: list[list[int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in starts or []):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], last + length)
        else:
            spans.append([first, last + length])
    edges = [0, *(e for s in spans for e in s), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])), spans


def remove_repeats(docs: DataFrame, length: int = LENGTH, together: int = TOGETHER) -> DataFrame:
    """``docs`` with ``cut``: a struct of ``kept`` (binary), ``n_bytes`` and ``spans`` (first byte, end).

    Texts are read as UTF-8 bytes, a null as empty. Each byte is removed that lies
    in a string of ``length`` bytes which also starts anywhere else, in the same text
    or another; strings are judged on the texts as given. Spans are the removed
    stretches. Rows with equal id and text are different texts. Memory grows with a
    long text's bytes, by a few times, as texts are cut into segments slice by slice. A column named cut
    is replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "cut")]

    def kept(text: str | None, starts: list | None) -> dict:
        raw = (text or "").encode()
        left, spans = outside(raw, starts, length)
        return {"kept": left, "n_bytes": len(raw), "spans": [{"first": a, "end": b} for a, b in spans]}

    cut = F.udf(kept, "kept binary, n_bytes long, spans array<struct<first: bigint, end: bigint>>", useArrow=True)
    return (with_starts(docs, others, length, together).withColumn("cut", cut("text", "starts"))
            .select(*[F.col("others")[c].alias(c) if c in others else F.col("text") for c in docs.columns if c != "cut"], "cut"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages taken out of their texts; characters that are cut apart go, too.

    Texts are cut and decoded in one function: a second one after it would double
    the Python processes of every executor, each with a batch of texts in memory.
    """
    others = [c for c in docs.columns if c != "text"]
    left = F.udf(lambda text, starts: outside((text or "").encode(), starts, length)[0].decode(errors="ignore"), "string", useArrow=True)
    texts = with_starts(docs, others, length, TOGETHER).withColumn("text", left("text", "starts"))
    columns = {c: F.col("others")[c] for c in others} | {"text": F.col("text")}
    if "n_chars" in others:
        columns["n_chars"] = F.length("text").cast("long")
    return texts.select(*[columns[c].alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands elsewhere, too, with a digest of the rest."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("cut.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return remove_repeats(docs).select(
        "doc_id", F.col("cut.n_bytes").alias("n_bytes"), removed.alias("n_removed"),
        F.size("cut.spans").cast("long").alias("n_spans"), F.sha2("cut.kept", 256).alias("kept_sha256"))
