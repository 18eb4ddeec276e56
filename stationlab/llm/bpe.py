"""Byte-level BPE encoding and decoding, cut at boundaries that no token can cross.

If two bytes never stand side by side inside any token, no merge ever joins them,
so text may be cut between them and the fragments encoded by themselves. Cuts are
taken where such a pair leads from a visible character into white space: there
the tokenizer's own word pattern starts anew, too. The fragments are mostly single
words; each distinct one is encoded once by a task and then looked up.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.runtime import load_table

CACHED_CHARS = 4_000_000
OUTPUT_CHARS = 1_000_000
LEARNED_AT_ONCE = 10_000


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(tokenizer: dict) -> list[bytes]:
    """The bytes of every token, added ones included."""
    alphabet = byte_alphabet()
    tokens = [bytes(alphabet[c] for c in t) for t in tokenizer["model"]["vocab"] if all(c in alphabet for c in t)]
    return tokens + [t["content"].encode() for t in tokenizer.get("added_tokens", [])]


def joined_pairs(tokens: list[bytes]) -> np.ndarray:
    """A 256 x 256 table: True where the two bytes stand side by side inside some token."""
    inside = np.zeros((256, 256), bool)
    for token in tokens:
        part = np.frombuffer(token, np.uint8)
        inside[part[:-1], part[1:]] = True
    return inside


def fragment_pattern(tokenizer: dict) -> re.Pattern:
    """A pattern whose matches are the fragments between certain cuts.

    White space opens a fragment where no token joins it to the byte before. Of
    the few bytes that some token does join to it, only the characters that the
    tokens spell (such as a no-break space) hold a fragment together.
    """
    kind = tokenizer.get("pre_tokenizer") or {}
    if (kind.get("type") != "ByteLevel" or not kind.get("use_regex", True) or kind.get("add_prefix_space")
            or tokenizer.get("normalizer")):
        raise ValueError("a byte-level tokenizer without normalizer and prefix space is needed")
    tokens = token_bytes(tokenizer)
    inside, blanks, holding = joined_pairs(tokens), b"\t\n\x0b\x0c\r ", set()
    for blank in blanks:
        before = {a for a in range(256) if inside[a, blank] and a not in blanks}
        spelled = {t[:i].decode(errors="replace")[-1:] for t in tokens if before
                   for i in range(1, len(t)) if t[i] == blank and t[i - 1] in before}
        if "\ufffd" in spelled:  # some token begins inside the character: no cut is certain
            return re.compile(r"(?s).+")
        holding |= spelled
    white = "".join(f"\\x{b:02x}" for b in blanks)
    held = f"(?:(?<=[{re.escape(''.join(sorted(holding)))}])[{white}]+[^{white}]*)*" if holding else ""
    return re.compile(f"[{white}]*[^{white}]+{held}|[{white}]+")


class FragmentCoder:
    """Encodes and decodes texts by their fragments; lives as long as a task."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.pattern = fragment_pattern(json.loads(tokenizer_json))
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ids: dict[str, bytes] = {}  # packed as int32: a list of numbers takes several times the memory
        self.changed: dict[str, str] = {}  # fragments that don't decode to themselves
        self.held = 0

    def _learn(self, fragments: list[str]) -> None:
        for i in range(0, len(fragments), LEARNED_AT_ONCE):
            some = fragments[i:i + LEARNED_AT_ONCE]
            ids = [e.ids for e in self.tokenizer.encode_batch(some, add_special_tokens=False)]
            back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
            self.ids.update((f, array("i", x).tobytes()) for f, x in zip(some, ids))
            self.changed.update((f, b) for f, b in zip(some, back) if f != b)
        self.held += sum(map(len, fragments))

    def __call__(self, text: str) -> tuple[list[int], str]:
        fragments = self.pattern.findall(text)
        if self.held > CACHED_CHARS:
            self.ids, self.changed, self.held = {}, {}, 0
        if new := set(fragments).difference(self.ids):
            self._learn(list(new))
        ids = array("i", b"".join([self.ids[f] for f in fragments])).tolist()
        return ids, "".join([self.changed.get(f, f) for f in fragments] if self.changed else fragments)


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return doc_id, ``token_ids`` (array<int>) and ``decoded``, the text the ids give back.

    ``docs`` needs doc_id and text; other columns are left out, and every row
    gives a row. A null text counts as empty and has no ids. Strings of special
    tokens inside a text become those tokens, as the tokenizers library has it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # the vocabulary's file, whatever the corpus
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = FragmentCoder(shared.value)
        for batch in batches:
            start, size, ids, decoded = 0, 0, [], []
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                got, back = coder(text)
                ids.append(np.array(got, np.int32))
                decoded.append(back)
                size += len(text)
                if size > OUTPUT_CHARS or i == batch.num_rows - 1:
                    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, len(ids)), lists, pa.array(decoded, pa.string())],
                        names=["doc_id", "token_ids", "decoded"])
                    start, size, ids, decoded = i + 1, 0, [], []

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, token_ids array<int>, decoded string")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's file as text; by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of tokens of each document, with digests of its ids and of the text decoded from them."""
    coded = encode_documents(load_table(spark, data_dir, "documents"), read_tokenizer())
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
