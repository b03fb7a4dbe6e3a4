"""Byte-pair encoding and decoding by cutting text where no token can reach across.

A byte pair that stands inside no vocabulary token marks a certain cut: no
merge can ever join its two sides, so the sides encode independently and their
token ids concatenate. Text is cut in two steps. First at the spaces that follow
another character, which gives word-sized chunks that repeat all over a corpus;
then, inside a chunk not met before, at the pre-tokenizer's boundaries and at
every other impossible byte pair. All fragments of a batch are merged together
in numpy, and a worker looks up the chunks it has met.

Vocabularies are byte-level BPE files in the JSON layout of the ``tokenizers``
library. Results equal that library's, with no special tokens added; special
strings that stand in a text become their own ids, as it does by default.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE vocabularies: contractions, then runs of
#: letters, digits or other signs with at most one leading space, then white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Distinct chunks a worker remembers before it starts afresh.
REMEMBERED = 400_000
#: The rank of a pair that no merge joins.
NEVER = 1 << 30


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def batches(texts: Iterable[str | None], characters: int = 1_000_000) -> Iterator[list[str | None]]:
    """Texts in groups of about so many characters, so that memory does not follow the row count."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= characters:
            yield group
            group, size = [], 0
    yield group


def byte_lengths(parts: list[str] | list[bytes]) -> np.ndarray:
    """The size of each part in UTF-8 bytes."""
    raw = map(str.encode, parts) if parts and isinstance(parts[0], str) else parts
    return np.fromiter(map(len, raw), np.int64, len(parts))


class Vocabulary:
    """One byte-level BPE vocabulary, ready to encode and decode."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        before, model = spec.get("pre_tokenizer") or {}, spec["model"]
        if (
            model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
            or not before.get("use_regex", True) or spec.get("normalizer") or model.get("ignore_merges")
        ):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        added = spec.get("added_tokens") or []
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("special tokens that take in their surroundings are not supported")
        alphabet = byte_alphabet()
        ids = {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items()
               if all(c in alphabet for c in token)}
        self.special = {t["content"]: t["id"] for t in added}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        tokens = {i: token for token, i in ids.items()} | {i: s.encode() for s, i in self.special.items()}
        tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = byte_lengths(tokens)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.raw = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.byte_ids = np.array([ids.get(bytes([b]), -1) for b in range(256)], dtype=np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merges = [tuple(bytes(alphabet[c] for c in side) for side in m) for m in merges]
        pairs = np.array([(ids[a] << 32) + ids[b] for a, b in merges] + [-1])
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.merged = np.array([ids[a + b] for a, b in merges])
        self.joined = np.zeros((256, 256), dtype=bool)
        for token in ids:
            for a, b in zip(token, token[1:]):
                self.joined[a, b] = True
        self.split = regex.compile(SPLIT).findall
        self.known = {s: np.int32(i).tobytes() for s, i in self.special.items()}
        self.first_ranks = self._rank(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256)).reshape(256, 256)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge that joins each pair of ids, NEVER where there is none."""
        wanted = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.order[at], NEVER)

    def _merge(self, raw: np.ndarray, fragment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many fragments at once, with the place in ``raw`` where each token starts.

        ``fragment`` numbers the fragment of every byte. Each pass joins, in every
        fragment, the pair of lowest rank wherever it stands, left to right.
        """
        ids, place = self.byte_ids[raw], np.arange(len(raw))
        rank = np.full(len(raw), NEVER)
        inner = np.flatnonzero(fragment[1:] == fragment[:-1])
        rank[inner] = self.first_ranks[raw[inner], raw[inner + 1]]
        done = []
        while len(ids):
            first = np.flatnonzero(np.diff(fragment, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(ids)))
            keep = lowest != NEVER
            done.append((place[~keep], ids[~keep]))
            hit = np.flatnonzero(keep & (rank == lowest))
            # In a run of one repeated token every second pair is free to join.
            count = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) != 1, count, 0))
            hit = hit[(count - run) % 2 == 0]
            ids[hit] = self.merged[rank[hit]]
            keep[hit + 1] = False
            hit = np.cumsum(keep)[hit] - 1
            ids, place, fragment, rank = ids[keep], place[keep], fragment[keep], rank[keep]
            rank[hit] = NEVER
            changed = np.concatenate([hit, hit - 1])
            changed = changed[(changed >= 0) & (changed < len(ids) - 1)]
            changed = changed[fragment[changed] == fragment[changed + 1]]
            rank[changed] = self._rank(ids[changed], ids[changed + 1])
        place, ids = (np.concatenate(x) for x in zip(*done)) if done else (place, ids)
        order = np.argsort(place)
        return place[order], ids[order].astype(np.int32)

    def _encode_chunks(self, chunks: list[str]) -> dict[str, bytes]:
        """Packed token ids by chunk: cut chunks into fragments, merge all of those together."""
        # Chunks that start with one space and a sign split alike alone and side by side.
        alike = [c for c in chunks if c[0] == " " and len(c) > 1 and not c[1].isspace()]
        others = list(set(chunks).difference(alike))
        parts = self.split("".join(alike)) + [part for c in others for part in self.split(c)]
        chunks = alike + others
        raw = np.frombuffer("".join(chunks).encode(), dtype=np.uint8)
        cut = np.ones(len(raw), dtype=bool)
        cut[1:] = ~self.joined[raw[:-1], raw[1:]]
        cut[np.cumsum(byte_lengths(parts))[:-1]] = True
        place, ids = self._merge(raw, np.cumsum(cut))
        ends = (np.searchsorted(place, np.cumsum(byte_lengths(chunks))) * 4).tolist()
        packed = ids.tobytes()
        return {c: packed[a:b] for c, a, b in zip(chunks, [0, *ends], ends)}

    def _chunks(self, text: str) -> list[str]:
        """Text cut before the spaces that follow another character; special strings stand alone."""
        if self.special and any(s in text for s in self.special):
            parts = self.specials.split(text)
            return [x for p in parts if p for x in ([p] if p in self.special else self._chunks(p))]
        first, *words = text.split(" ")
        if "" in words:
            # A run of spaces may hold tokens of several spaces, so it stays in one piece.
            return re.split(r"(?<=\S)(?= )", text)
        return [first, *map(" ".__add__, words)] if first else [*map(" ".__add__, words)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Token ids of each text as packed int32; nothing for a missing text."""
        for group in batches(texts):
            cut = [self._chunks(text) if text else [] for text in group]
            wanted = set().union(*cut)
            if len(self.known) + len(wanted) > REMEMBERED:
                self.known = {s: np.int32(i).tobytes() for s, i in self.special.items()}
            if chunks := list(wanted.difference(self.known)):
                self.known |= self._encode_chunks(chunks)
            for chunks in cut:
                yield b"".join(map(self.known.__getitem__, chunks))

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        place = np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ids) else 0)
        return self.raw[place].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    """The vocabulary of a definition, built once per worker process."""
    return Vocabulary(definition)


def read_definition(path: str) -> str:
    """The text of a vocabulary file, a few MB at most, read where the job is started."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """Token ids of a text column as ``array<int>``; a NULL or empty text gives an empty array."""
    shared = spark.sparkContext.broadcast(read_definition(vocabulary_path))

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        one = vocabulary(shared.value)
        parts = list(one.encode(t.as_py() for t in texts))
        ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int64).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(parts), dtype=np.int32)))

    return encoded(text)


def count(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """Number of tokens of a text column; 0 for a NULL or empty text."""
    shared = spark.sparkContext.broadcast(read_definition(vocabulary_path))

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        one = vocabulary(shared.value)
        return pa.array([len(ids) // 4 for ids in one.encode(t.as_py() for t in texts)], pa.int64())

    return counted(text)


def decode(spark: SparkSession, ids: Column, vocabulary_path: str) -> Column:
    """The text of an ``array<int>`` column of token ids; NULL or empty ids give an empty text."""
    shared = spark.sparkContext.broadcast(read_definition(vocabulary_path))

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        one = vocabulary(shared.value)
        return pa.array([one.decode(x.values.to_numpy()) if x.is_valid else "" for x in lists], pa.string())

    return decoded(ids)
