"""Token-id files with constant-time access by document key.

Payload: documents in ascending key order, cut into shards (one per task) and
blocks of bounded size. A block is a row with the raw little-endian ids of its
documents one after the other, 16 bits each if the vocabulary allows it, else 32.

Index: keys are dealt into buckets by hash. Each bucket holds a minimal perfect
hash function, which gives every key its own slot among as many slots as there
are keys. A slot stores a fingerprint of its key and the place of its ids: shard,
block, offset and length. A lookup computes one slot, checks the fingerprint and
reads one run of ids; keys themselves aren't stored.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.models import Model

from loanlens.llm.batches import by_text_size
from loanlens.llm.memo import kept
from loanlens.llm.tables import stored

#: Ids per payload block (a longer document has a block of its own), and mean keys per index bucket.
BLOCK_IDS, BUCKET_KEYS = 1 << 20, 1 << 12
#: Bytes of words and ids that a worker keeps from batch to batch.
REMEMBERED = 96 << 20
#: Words encoded at once. The tokenizer's result takes much more memory than the ids.
TOGETHER = 1 << 12
PLACE = ["shard", "block", "offset", "length"]
#: Letters of Latin-1 in lower case, and what may stand beside a run of marks or digits
#: that is parted from it: letters of Latin-1 and white space.
SMALL = "abcdefghijklmnopqrstuvwxyzªµºßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
BESIDE = f"{SMALL}{SMALL[:26].upper()}À-ÖØ-Þ\t-\r \x85\xa0"
#: A run's first character stands before the look behind it, as it is searched for faster so.
MARK = f"[^{BESIDE}'\u0100-\U0010ffff]"
MARKS = re.compile(f"{MARK}(?<![^{BESIDE}]{MARK}){MARK}*+(?![^{BESIDE}])")
PLAIN, WIDE = re.compile(f"[{SMALL}]+"), re.compile("[\u0100-\U0010ffff]")


class Encoded(NamedTuple):
    ids: list[int]


class ModelAlone:
    """Encodes words like a tokenizer that has nothing but this model. A tokenizer spends
    most of its time for a short word on preparing it and on describing the result."""

    def __init__(self, model: Model):
        self.tokenize = model.tokenize

    def encode(self, word: str, add_special_tokens: bool = False) -> Encoded:
        return Encoded([token.id for token in self.tokenize(word)])

    def encode_batch_fast(self, words: list[str], add_special_tokens: bool = False) -> list[Encoded]:
        return list(map(self.encode, words))


class WordIds(dict):
    """Ids of text without white space, as little-endian 32-bit integers.

    For tokenizers that lower-case, drop white space, never join what white space parts
    and part letters from marks, but for apostrophes. Distinct words are encoded
    together, once per worker. Those of small letters only, by far the most, go straight
    to the tokenizer's model, in the characters that it has for these letters.
    """

    def __init__(self, specification: str):
        super().__init__()
        self.complete, self.held = Tokenizer.from_str(specification), 0
        self.tokenizer = ModelAlone(self.complete.model)
        self.letters = {ord(c): self.complete.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in SMALL}
        self.special = [t.content.lower() for t in self.complete.get_added_tokens_decoder().values()]

    def part(self, text: str) -> str:
        """The text with spaces between words that give its ids one after the other, as
        few different ones as is easily done."""
        lower = text.lower()
        if not any(s in lower for s in self.special):  # these count only as they are written
            text = MARKS.sub(r" \g<0> ", lower if text.isascii() or not WIDE.search(text) else text)
        return text.replace("\n", " ")

    def learn(self, words: set[str]) -> None:
        """Make sure that all ``words`` are known."""
        if self.held > REMEMBERED:
            self.clear()
            self.held = 0
        new = words.difference(self)
        plain = list(filter(PLAIN.fullmatch, new))
        self._add(self.tokenizer, plain, [w.translate(self.letters) for w in plain])
        others = list(new.difference(plain))
        self._add(self.complete, others, others)

    def _add(self, tokenizer: Tokenizer | ModelAlone, words: list[str], written: list[str]) -> None:
        for start in range(0, len(words), TOGETHER):
            found = tokenizer.encode_batch_fast(written[start:start + TOGETHER], add_special_tokens=False)
            for word, encoded in zip(words[start:start + TOGETHER], found):
                self[word] = ids = array("I", encoded.ids).tobytes()
                self.held += len(word) + len(ids) + 200


def _words(specification: str) -> WordIds:
    """The word ids of this Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return kept(("words", specification), lambda: WordIds(specification))


def encode_words(texts: list[str | None], specification: str, end_id: int) -> list[np.ndarray]:
    """Ids of whole texts, each with ``end_id`` at its end. Each distinct word is looked
    up once; its ids are then copied to all its places."""
    words = _words(specification)
    split = pc.split_pattern(pa.array([words.part(t or "") for t in texts], pa.large_string()), " ")
    coded = split.values.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    known = list(map(words.get, distinct))
    words.learn({word for word, ids in zip(distinct, known) if ids is None})
    known = [words[word] if ids is None else ids for word, ids in zip(distinct, known)]
    _, places, ids = pa.array(known, pa.large_binary()).take(coded.indices).buffers()
    cuts = np.frombuffer(places, "<i8")[split.offsets.to_numpy()] // 4
    ids = np.frombuffer(ids or b"", "<u4", count=cuts[-1])
    return [np.append(ids[start:end], np.uint32(end_id)) for start, end in zip(cuts, cuts[1:])]


# --- minimal perfect hashing -------------------------------------------------

def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of integer keys."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def build_slots(keys: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash function for distinct keys: one bit array per
    level. A key alone at its position of a level stays there; keys that collide
    go on to the next level."""
    levels = []
    while len(keys):
        at = _mix(keys, len(levels)) % np.uint64(2 * len(keys))
        count = np.bincount(at.astype(np.int64), minlength=2 * len(keys))
        levels.append(count == 1)
        keys = keys[count[at.astype(np.int64)] > 1]
    return levels


def find_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Slot of each key; any other key gets some slot or -1."""
    slots = np.full(len(keys), -1)
    open_, before = np.arange(len(keys)), 0
    for number, bits in enumerate(levels):
        at = (_mix(keys[open_], number) % np.uint64(len(bits))).astype(np.int64)
        rank = np.cumsum(bits) - 1 + before
        hit = bits[at]
        slots[open_[hit]] = rank[at[hit]]
        open_, before = open_[~hit], before + int(bits.sum())
    return slots


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32).astype(np.int64)


# --- files -------------------------------------------------------------------

@dataclass
class TokenFiles:
    """The payload and index tables, as written."""

    payload: DataFrame
    index: DataFrame
    buckets: int
    width: int


def _ordered_blocks(docs: DataFrame, specification: str, end_id: int, width: int) -> DataFrame:
    def encode(batches):
        shard, block = TaskContext.get().partitionId(), 0
        keys, ids, size = [], [], 0

        def full():
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([size], pa.int64()),
                 pa.array([keys], pa.list_(pa.int64())), pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                 pa.array([np.concatenate(ids).astype(f"<u{width}").tobytes()])],
                ["shard", "block", "n_ids", "keys", "lengths", "ids"])

        for batch in by_text_size(batches):
            for key, encoded in zip(batch["key"].to_pylist(), encode_words(batch["text"].to_pylist(), specification, end_id)):
                if ids and size + len(encoded) > BLOCK_IDS:
                    yield full()
                    block, keys, ids, size = block + 1, [], [], 0
                keys.append(key)
                ids.append(encoded)
                size += len(encoded)
        if ids:
            yield full()

    ordered = docs.repartitionByRange("key").sortWithinPartitions("key", "text")
    return ordered.mapInArrow(encode, "shard int, block int, n_ids long, keys array<long>, lengths array<long>, ids binary")


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text") -> TokenFiles:
    """Encode whole texts (null: empty) and write payload and index.

    Rows without a key can't be looked up and aren't written. Repeated keys lie
    next to each other, ordered by text, and are found together.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        specification = f.read()
    width = 2 if max(end_id, Tokenizer.from_str(specification).get_vocab_size() - 1) < 1 << 16 else 4
    rows = docs.select(F.col(doc_id).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    payload = stored(_ordered_blocks(rows, specification, end_id, width), "token-files-payload")

    def places(batches):
        """Offsets within the block, from the lengths of all its documents."""
        for batch in batches:
            for shard, block, keys, lengths in zip(*(batch[c].to_pylist() for c in ("shard", "block", "keys", "lengths"))):
                n = len(keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array([shard] * n, pa.int32()), pa.array([block] * n, pa.int32()),
                     pa.array(np.cumsum([0, *lengths[:-1]]), pa.int64()), pa.array(lengths, pa.int64())], ["key", *PLACE])

    entries = payload.select("shard", "block", "keys", "lengths").mapInArrow(
        places, "key long, shard int, block int, offset long, length long")
    buckets = max(1, payload.agg(F.sum(F.size("keys"))).first()[0] or 0) // BUCKET_KEYS + 1

    def build(group: pa.Table) -> pa.Table:
        keys = group["key"].to_numpy()
        distinct, which = np.unique(keys, return_inverse=True)
        levels = build_slots(distinct)
        slots = find_slots(levels, distinct)
        order = np.argsort(slots[which], kind="stable")
        marks = np.empty(len(distinct), dtype=np.int64)
        marks[slots] = fingerprints(distinct)
        columns = {"bucket": pa.array([group["bucket"][0].as_py()], pa.int32()),
                   "levels": pa.array([[np.packbits(x).tobytes() for x in levels]], pa.list_(pa.binary())),
                   "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int64())),
                   "fingerprints": pa.array([marks], pa.list_(pa.int64())),
                   "ends": pa.array([np.cumsum(np.bincount(slots[which], minlength=len(distinct)))], pa.list_(pa.int64()))}
        for name in PLACE:
            columns[name] = pa.array([group[name].to_numpy()[order]], pa.list_(pa.int64()))
        return pa.table(columns)

    schema = "bucket int, levels array<binary>, sizes array<long>, fingerprints array<long>, ends array<long>, " + ", ".join(
        f"{n} array<long>" for n in PLACE)
    index = entries.withColumn("bucket", _bucket(F.col("key"), buckets)).groupBy("bucket").applyInArrow(build, schema)
    return TokenFiles(payload, stored(index, "token-files-index"), buckets, width)


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def locate(files: TokenFiles, keys: DataFrame) -> DataFrame:
    """``(key, shard, block, offset, length)`` of the documents with these keys."""
    def look_up(wanted: pa.Table, index: pa.Table) -> pa.Table:
        out = {"key": np.zeros(0, np.int64), **{n: np.zeros(0, np.int64) for n in PLACE}}
        if wanted.num_rows and index.num_rows:
            row = index.to_pylist()[0]
            levels = [np.unpackbits(np.frombuffer(x, np.uint8), count=n).astype(bool) for x, n in zip(row["levels"], row["sizes"])]
            asked = np.unique(wanted["key"].to_numpy())
            slots = find_slots(levels, asked)
            real = (slots >= 0) & (np.array(row["fingerprints"])[slots] == fingerprints(asked))
            asked, slots = asked[real], slots[real]
            ends = np.array([0, *row["ends"]])
            count = ends[slots + 1] - ends[slots]
            at = np.repeat(ends[slots] - np.cumsum(count) + count, count) + np.arange(count.sum())
            out = {"key": np.repeat(asked, count), **{n: np.array(row[n])[at] for n in PLACE}}
        return pa.table({n: pa.array(v.astype("int32" if n in ("shard", "block") else "int64")) for n, v in out.items()})

    asked = keys.select(F.col(keys.columns[0]).cast("long").alias("key")).dropna()
    asked = asked.withColumn("bucket", _bucket(F.col("key"), files.buckets))
    return asked.groupBy("bucket").cogroup(files.index.groupBy("bucket")).applyInArrow(
        look_up, "key long, shard int, block int, offset long, length long")


def read_documents(files: TokenFiles, keys: DataFrame, checksums: bool = False) -> DataFrame:
    """Read the ids of the documents with these keys.

    Returns ``key, start, n_tokens`` and ``ids`` (array<int>), or with
    ``checksums`` the CRC-32 of the ids as little-endian 32-bit integers.
    ``start`` counts the ids of all documents before it.
    """
    totals = files.payload.groupBy("shard").agg(F.sum("n_ids").alias("ids"))  # a row per written file
    before = totals.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    in_shard = Window.partitionBy("shard").orderBy("block")
    blocks = files.payload.select("shard", "block", (F.sum("n_ids").over(in_shard) - F.col("n_ids")).alias("inside"))
    starts = blocks.join(before, "shard").select("shard", "block", (F.col("before") + F.col("inside")).alias("first"))
    runs = locate(files, keys).groupBy("shard", "block").agg(F.collect_list(F.struct("key", "offset", "length")).alias("runs"))
    width = files.width

    def cut(batches):
        for batch in batches:
            for first, runs, ids in zip(batch["first"].to_pylist(), batch["runs"].to_pylist(), batch["ids"]):
                data = np.frombuffer(ids.as_buffer(), f"<u{width}")
                parts = [data[r["offset"]:r["offset"] + r["length"]].astype("<u4") for r in runs]
                got = (pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64()) if checksums
                       else pa.array([p.astype("int32") for p in parts], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["key"] for r in runs], pa.int64()), pa.array([first + r["offset"] for r in runs], pa.int64()),
                     pa.array([r["length"] for r in runs], pa.int64()), got],
                    ["key", "start", "n_tokens", "ids_crc32" if checksums else "ids"])

    found = files.payload.select("shard", "block", "ids").join(runs.join(starts, ["shard", "block"]), ["shard", "block"])
    kind = "ids_crc32 long" if checksums else "ids array<int>"
    return found.select("first", "runs", "ids").mapInArrow(cut, f"key long, start long, n_tokens long, {kind}")
