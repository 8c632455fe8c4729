"""Byte-pair encoding of texts with a published vocabulary, and decoding back to text.

A task collects the distinct pieces of its texts and merges them all at once:
an index maps every mergeable pair to its positions in all pieces, pairs are
applied in ascending rank, and each merge updates the positions of the pairs
it makes.
"""

import hashlib
import heapq
import json
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balmarket.llm.text import per_text
from balmarket.sources.tables import read_table

# How byte-level vocabularies split a text before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# A space inside or at the end of a longer run of white space, where no piece need begin.
INNER_SPACE = re.compile(r"\s \s|\s \Z")

# Bytes of text encoded at a time.
CHUNK_BYTES = 2 << 20

# Distinct pieces, and words after a space, whose ids a task remembers.
REMEMBERED = 300_000


def byte_letters() -> dict[str, int]:
    """The printable letter by which a byte-level vocabulary writes each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merge ranks and special tokens of a byte-level tokenizer file."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        letters, model = byte_letters(), content["model"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", ())}
        self.bytes = {i: bytes(map(letters.get, token)) for token, i in ids.items() if token not in self.special}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = ids[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([ids[a] for a, _ in merges], np.int64)
        right = np.array([ids[b] for _, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        keys = left << 32 | right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        special = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self.split = re.compile(f"({special})") if special else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of tokens, -1 where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)


class PairIndex:
    """All pieces of a batch as one linked list of tokens, with the positions of every mergeable pair."""

    def __init__(self, vocabulary: Vocabulary, pieces: list[bytes]):
        self.vocabulary = vocabulary
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        raw = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
        self.token = vocabulary.of_byte[raw]
        self.token[self.starts + sizes] = -1  # the end of a piece pairs with nothing
        self.next = np.arange(1, len(raw) + 1)
        self.last = np.arange(-1, len(raw) - 1)
        self.places: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self._add(np.arange(len(raw) - 1))

    def _add(self, at: np.ndarray) -> None:
        """Enters the pairs that begin at these positions."""
        left, right = self.token[at], self.token[self.next[at]]
        ranks = np.where((left >= 0) & (right >= 0), self.vocabulary.ranks(left, right), -1)
        at, ranks = at[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]]).tolist() if len(ranks) else []
        for a, b in zip(cuts, [*cuts[1:], len(ranks)]):
            rank = int(ranks[a])
            if rank not in self.places:
                self.places[rank] = []
                heapq.heappush(self.active, rank)
            self.places[rank].append(at[a:b])

    def merge(self) -> None:
        """Applies the pairs from the lowest rank up until none is left."""
        token, following, previous = self.token, self.next, self.last
        left, right = self.vocabulary.keys >> 32, self.vocabulary.keys & 0xFFFFFFFF
        slot = np.argsort(self.vocabulary.order)
        while self.active:
            rank = heapq.heappop(self.active)
            found = self.places.pop(rank)
            at = np.sort(np.concatenate(found))
            a, b = left[slot[rank]], right[slot[rank]]
            # Positions whose pair an earlier merge took away are skipped.
            at = at[(token[at] == a) & (token[following[at]] == b)]
            if a == b and len(at) > 1:
                # In a run of one token the pairs overlap: from the left, every other one merges.
                new = np.r_[True, at[1:] != following[at[:-1]]]
                run = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            if not len(at):
                continue
            gone = following[at]
            token[at], token[gone] = self.vocabulary.merged[rank], -2
            following[at] = following[gone]
            previous[following[at]] = at
            before = previous[at]
            # A neighbour that has just merged too is in the list already.
            self._add(np.concatenate([before[(before >= 0) & np.r_[True, before[1:] != at[:-1]]], at]))

    def ids(self) -> list[bytes]:
        """Every piece's token ids as little-endian 32-bit integers."""
        kept = self.token >= 0
        counts = np.cumsum(kept)
        packed = self.token[kept].astype("<u4").tobytes()
        ends = np.r_[self.starts[1:], len(self.token)] - 1
        first = np.where(self.starts > 0, counts[self.starts - 1], 0)
        return [packed[4 * a : 4 * b] for a, b in zip(first.tolist(), counts[ends].tolist())]


class Encoder:
    """Encodes texts, remembering the ids of what it has met.

    A space always begins a piece unless more white space surrounds it, so most
    texts can be cut at their spaces, and a word after a space is encoded once.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        new = list(pieces.difference(self.pieces))
        if new:
            index = PairIndex(self.vocabulary, [p.encode() for p in new])
            index.merge()
            self.pieces.update(zip(new, index.ids()))

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts in which special tokens count as ordinary text."""
        if len(self.pieces) + len(self.spaced) > REMEMBERED:
            self.pieces, self.spaced = {}, {}
        # A text is the pieces of its start, then either its words after a space or more pieces.
        new: set[str] = set()
        starts = []
        for text in texts:
            if INNER_SPACE.search(text):
                starts.append(PIECE.findall(text))
            else:
                first, *rest = text.split(" ")
                starts.append(PIECE.findall(first))
                new.update(set(rest).difference(self.spaced))
        spaced = {word: PIECE.findall(f" {word}") for word in new}
        self._learn({piece for own in spaced.values() for piece in own}.union(*starts))
        ids = self.pieces.__getitem__
        self.spaced.update((word, b"".join(map(ids, own))) for word, own in spaced.items())
        # Texts are split once more, as the words of all at once would take many times their room.
        return [
            b"".join(map(ids, first))
            + (b"" if INNER_SPACE.search(text) else b"".join(map(self.spaced.__getitem__, text.split(" ")[1:])))
            for text, first in zip(texts, starts)
        ]

    def encode(self, texts: list[str]) -> list[bytes]:
        special = self.vocabulary.special
        if self.vocabulary.split is None or not any(token in t for t in texts for token in special):
            return self.encode_plain(texts)
        parts = [self.vocabulary.split.split(t) for t in texts]
        plain = iter(self.encode_plain([part for own in parts for part in own[::2]]))
        return [
            b"".join(special[part].to_bytes(4, "little") if i % 2 else next(plain) for i, part in enumerate(own))
            for own in parts
        ]


class Decoder:
    """Turns token ids back into text; an id outside the vocabulary gives nothing."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes = [b""] * (max(vocabulary.bytes) + 1)
        for i, token in vocabulary.bytes.items():
            self.bytes[i] = token

    def decode(self, ids: bytes) -> str:
        known = np.frombuffer(ids, "<u4")
        return b"".join(map(self.bytes.__getitem__, known[known < len(self.bytes)].tolist())).decode("utf-8", "replace")


def read_definition(path: str | None = None) -> str:
    """The tokenizer file's content, read where the job starts; by default from the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """Adds every text's token ids as an array of integers; a null or empty text gives an empty one.

    A column named like ``into`` is replaced, here and in the functions below.
    """

    def start():
        encoder = Encoder(Vocabulary(definition))

        def encode(raw: list[bytes]) -> dict:
            packed = encoder.encode([t.decode("utf-8", "replace") for t in raw])
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
            ids = np.frombuffer(b"".join(packed), "<i4")
            return {"ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))}

        return encode

    return docs.withColumn(into, per_text("ids array<int>", start, CHUNK_BYTES)(text)["ids"])


def decode_tokens(docs: DataFrame, definition: str, tokens: str = "tokens", into: str = "text") -> DataFrame:
    """Adds the text of every array of token ids; null gives an empty text."""

    def decode(batches: pa.Array) -> pa.Array:
        decoder = Decoder(Vocabulary(definition))
        return pa.array([decoder.decode(np.array(ids or [], "<u4").tobytes()) for ids in batches.to_pylist()], pa.string())

    return docs.withColumn(into, F.arrow_udf(decode, "string")(tokens))


def encoding_digests(docs: DataFrame, definition: str, text: str = "text", into: str = "encoding") -> DataFrame:
    """Adds a struct on each text's encoding: token count, and SHA-256 of the ids and of the decoded text."""

    def start():
        vocabulary = Vocabulary(definition)
        encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)

        def digest(raw: list[bytes]) -> dict:
            packed = encoder.encode([t.decode("utf-8", "replace") for t in raw])
            return {
                "n_tokens": [len(p) // 4 for p in packed],
                "ids_sha256": [hashlib.sha256(p).hexdigest() for p in packed],
                "decoded_sha256": [hashlib.sha256(decoder.decode(p).encode()).hexdigest() for p in packed],
            }

        return digest

    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.withColumn(into, per_text(schema, start, CHUNK_BYTES)(text))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's encoding and of its decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encoding_digests(docs, read_definition()).select("doc_id", "encoding.*")
