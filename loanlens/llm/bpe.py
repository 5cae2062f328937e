"""Byte-pair encoding by dynamic programming over prefixes.

Byte-pair encoding gives every prefix of a piece of text exactly one last token.
A token that ends at a position is that last token if it fits the last token of
the prefix before it: encoding the two joined must give back the same two. An
Aho-Corasick automaton over the vocabulary lists the tokens ending at each
position, a test on the order of merges decides whether two tokens fit, and
back-pointers from the end of the piece spell out its ids. The work is linear in
the text, however long a piece is, and the ids equal those of the merge loop.
"""

from __future__ import annotations

import json
from array import array
from dataclasses import dataclass
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.batches import by_text_size
from loanlens.llm.memo import Memo, kept

#: How byte-level vocabularies cut text before encoding.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space around a space: here cutting at spaces alone would cut wrongly.
SPACE_RUN = regex.compile(r"\s \s")
NEVER = 1 << 40
#: Pairs of tokens of which a worker remembers whether they fit.
KNOWN_PAIRS = 1 << 19


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files:
    visible Latin-1 characters stand for themselves, the others for the
    characters from 256 on, in order."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


@dataclass
class BytePairCodec:
    """Encoder and decoder for one byte-level vocabulary.

    Encoded words are remembered, since text repeats them.
    """

    vocabulary: dict[bytes, int]
    merges: dict[tuple[int, int], int]
    specials: dict[str, int]

    def __post_init__(self):
        self.pieces = {i: t for t, i in self.vocabulary.items()} | {i: t.encode() for t, i in self.specials.items()}
        #: per token: the rank of the merge that makes it, and its two parts
        self.made = {}
        for (a, b), rank in self.merges.items():
            self.made.setdefault(self.vocabulary[self.pieces[a] + self.pieces[b]], (rank, a, b))
        #: answers of ``fits`` by hash, each with its pair of tokens
        self.known = array("q", [-1]) * KNOWN_PAIRS
        self.automaton = ahocorasick.Automaton()
        for token, i in self.vocabulary.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), i, self._stands(i)))
        self.automaton.make_automaton()
        self.chunks = Memo(self._chunk, 64 << 20)
        # asked for only when a chunk is new
        self.words = Memo(lambda piece: np.array(self.encode_piece(piece.encode()), "<u4").tobytes(), 24 << 20)
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None

    @classmethod
    def from_json(cls, text: str) -> BytePairCodec:
        """Read a tokenizer file with a byte-level BPE model."""
        spec = json.loads(text)
        number = {c: b for b, c in enumerate(byte_characters())}
        raw = lambda token: bytes(number[c] for c in token)
        ids = spec["model"]["vocab"]
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        return cls({raw(t): i for t, i in ids.items() if t not in specials},
                   {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}, specials)

    def fits(self, left: int, right: int) -> int:
        """Whether ``right`` can follow ``left``, from memory where possible."""
        pair = left << 32 | right
        at = (left * 50021 + right) % KNOWN_PAIRS
        known = self.known[at]
        if known >> 1 != pair:
            self.known[at] = known = pair << 1 | self._fits(left, right)
        return known & 1

    def _fits(self, left: int, right: int) -> bool:
        """Whether no merge ever joins characters across the two tokens' border.

        While they are built, the piece at the border on either side grows by
        merges of rising rank. The border holds as long as each pair of pieces
        that meet there has a later merge than the next growth of one of them;
        among equal merges the one further left goes first.
        """
        def growth(token, side):
            steps, until = [], NEVER
            while True:
                rank, *parts = self.made.get(token, (-1,))
                steps.append((token, until))
                if rank < 0:
                    return steps[::-1]
                token, until = parts[side], rank

        a, b = growth(left, 1), growth(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = self.merges.get((x, y), NEVER)
            if rank < x_until and rank <= y_until and rank < NEVER:
                return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        whole = self.vocabulary.get(piece)
        if whole is not None and len(piece) == 1:
            return [whole]
        last = [-1] * (len(piece) + 1)  # per position, the last token of the text before it
        for end, (size, token, stands) in self.automaton.iter(piece.decode("latin-1")):
            if last[end + 1] < 0:
                start = end + 1 - size
                if stands if not start else last[start] >= 0 and self.fits(last[start], token):
                    last[end + 1] = token
        ids, end = [], len(piece)
        while end:
            ids.append(last[end])
            end -= len(self.pieces[last[end]])
        return ids[::-1]

    def _stands(self, token: int) -> bool:
        """Whether a token's own text is encoded as that token."""
        made = self.made.get(token)
        return made is None or not self.fits(made[1], made[2])

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a run of text between spaces, as little-endian 32-bit integers."""
        return b"".join(map(self.words.__getitem__, PIECES.findall(chunk)))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers. The text of a
        special token becomes that token."""
        parts = self.special.split(text) if self.special and any(s in text for s in self.specials) else [text]
        out = []
        for part in parts:
            if part in self.specials:
                out.append(self.specials[part].to_bytes(4, "little"))
            elif SPACE_RUN.search(part):
                out.append(self._chunk(part))
            elif part:
                first, *rest = part.split(" ")
                out.append(self.chunks[first])
                out += [self.chunks[f" {x}"] for x in rest]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of little-endian 32-bit ids; broken characters become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _codec(specification: str) -> BytePairCodec:
    """The codec of this Python worker, kept from task to task."""
    return kept(("byte pairs", specification), lambda: BytePairCodec.from_json(specification))


def encode_and_decode(docs: DataFrame, tokenizer_file: str, keep: dict[str, Column], text: str = "text",
                      digests: bool = False) -> DataFrame:
    """Encode whole texts and decode them again.

    ``tokenizer_file`` is a tokenizer's JSON file on the driver. Returns the
    columns ``keep`` of every row with ``n_tokens``, ``ids`` (array<int>) and
    ``decoded``; with ``digests``, the SHA-256 of the ids (as little-endian
    32-bit integers) and of the decoded text instead. A null text is an empty one.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        specification = f.read()
    added = {"ids_sha256": "string", "decoded_sha256": "string"} if digests else {"ids": T.ArrayType(T.IntegerType()), "decoded": "string"}

    names = [*keep, "n_tokens", *added]

    def run(batches):
        codec = _codec(specification)
        for batch in by_text_size(batches, "_text", 1 << 20):
            ids = [codec.encode(t or "") for t in batch["_text"].to_pylist()]
            texts = map(codec.decode, ids)
            if digests:
                out = [[sha256(i).hexdigest() for i in ids], [sha256(t.encode()).hexdigest() for t in texts]]
            else:
                out = [pa.array([np.frombuffer(i, "<i4") for i in ids], pa.list_(pa.int32())), list(texts)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([len(i) // 4 for i in ids], pa.int64()), *(pa.array(x) for x in out)],
                names)

    rows = docs.select(*(c.alias(n) for n, c in keep.items()), F.col(text).alias("_text"))
    schema = rows.drop("_text").schema.add("n_tokens", "long")
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return rows.mapInArrow(run, schema)
