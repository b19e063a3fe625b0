"""Pack tokenized documents into training sequences of a fixed length.

Documents are cut into full windows first; what is left of each is packed best fit
decreasing: longest piece first, each into the open sequence with the least room that still
holds it.  A segment tree over the room left finds that sequence.  Every task packs the
documents it reads, in blocks of bounded size, so nothing is shuffled; only the last
sequences of a block may stay partly filled.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wharf.llm.rows import column, utf8
from wharf.tables import read_table

TOKENIZER = "word_bpe_49k.json"
LENGTH = 2048
END = 1
BLOCK_TOKENS = 4_000_000
CACHED_WORDS = 200_000
ID_BITS = 33  # sequences a task may number


class WordCache:
    """Token ids of texts, as little-endian 32-bit numbers, with the ids of words kept.

    For tokenizers that drop white space and case and never join letters with what surrounds
    them: the ids of a text are then those of its words in turn.  The first ``size`` words are
    kept, which takes in the frequent ones.
    """

    def __init__(self, path: str, size: int = CACHED_WORDS):
        self.tokenizer, self.plain, self.ends = tokenizers(path)
        self.size, self.known = size, {}

    def _ids(self, parts: list[bytes]) -> dict[bytes, bytes]:
        """The token ids of each part."""
        plain = [p for p in parts if _PRINTABLE.fullmatch(p) and b"<|" not in p] if self.plain else []
        ids = {}
        for at in range(0, len(plain), 1000):
            some = plain[at:at + 1000]
            found = np.array(self.plain.encode_batch_fast([b" ".join(some).decode()], add_special_tokens=False)[0].ids, "<u4")
            cuts = [0, *(4 * np.flatnonzero(self.ends[found]) + 4).tolist()]
            raw = found.tobytes()
            ids.update(zip(some, (raw[a:b] for a, b in zip(cuts, cuts[1:])), strict=True))
        other = [p for p in parts if p not in ids]
        for at in range(0, len(other), 10_000):
            some = other[at:at + 10_000]
            encoded = self.tokenizer.encode_batch_fast([p.decode() for p in some], add_special_tokens=False)
            ids.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(some, encoded))
        return ids

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        split = [text.split() if text else [] for text in texts]
        known = self.known
        new = {w: _parts(w) for w in set().union(*split) if w not in known}
        parts = self._ids(list({p for ps in new.values() for p in ps}))
        ids = {w: parts[ps[0]] if len(ps) == 1 else b"".join([parts[p] for p in ps]) for w, ps in new.items()}
        if len(known) < self.size:
            known.update(ids)
            ids = {}
        if ids:
            return [b"".join([known[w] if w in known else ids[w] for w in words]) for words in split]
        return [b"".join(map(known.__getitem__, words)) for words in split]


# How the tokenizer splits words of printable ASCII characters.
_PIECES = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
_PRINTABLE = re.compile(rb"[!-~]+")


def _parts(word: bytes) -> tuple[bytes, ...]:
    """The parts of a word that are encoded each on its own, in lower case.

    What may be the name of a special token stays as it is.
    """
    if b"<|" in word:
        return (word,)
    if word.isalpha():
        return (word.lower(),)
    if _PRINTABLE.fullmatch(word):
        return tuple(_PIECES.findall(word.lower()))
    word = word.lower()
    return (word[:-1], word[-1:]) if word[-1:] in (b".", b",") and word[-2:-1].isalnum() else (word,)


@lru_cache(1)
def tokenizers(path: str):
    """The tokenizer of a file; one with its vocabulary that takes ASCII parts split by blanks; which ids end a part.

    The latter two are None if the vocabulary does not mark the ends of words.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    spec = json.loads(whole.to_str())
    if not (mark := spec["model"].get("end_of_word_suffix")):
        return whole, None, None
    plain = Tokenizer.from_str(json.dumps(
        spec | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}))
    vocabulary = plain.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
    return whole, plain, ends


class RoomTree:
    """Open sequences by the room they have left, in a segment tree over the room."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.open = [0] * (2 * self.leaves)  # sequences below each node
        self.by_room: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``need``, and its room."""
        node = need + self.leaves
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):  # up to the next right neighbour in use
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.open[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, used = RoomTree(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        if n == size or not (found := tree.take(n)):
            found, used = (used, size), used + 1
        sequence[i], offset[i] = found[0], size - found[1]
        if found[1] > n:
            tree.put(found[0], found[1] - n)
    return sequence, offset, used


def _pack(keys: pa.Array, tokens: list[bytes], size: int, first: int, schema: pa.Schema) -> tuple[pa.RecordBatch, int]:
    """The pieces of some documents, placed in sequences numbered from ``first``."""
    counts = np.array([len(t) // 4 for t in tokens], np.int64)
    pieces = -(-counts // size)
    document = np.repeat(np.arange(len(tokens)), pieces)
    start = (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
    length = np.minimum(size, counts[document] - start)
    sequence, offset, used = best_fit_decreasing(length, size)
    ids = [tokens[d][4 * s:4 * (s + n)] for d, s, n in zip(document.tolist(), start.tolist(), length.tolist())]
    columns = [keys.take(pa.array(document)), start, length, pa.array(ids, pa.binary()), counts[document],
               sequence + first, offset]
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], schema=schema), first + used


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, end: int = END,
         doc_id: str = "doc_id", text: str = "text", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``length`` tokens.

    Columns: ``doc_id``; ``start``, the document's tokens before the piece; ``length``;
    ``ids``, the token ids as little-endian 32-bit numbers; ``doc_tokens``, the tokens of the
    document with its ``end`` token; ``sequence_id``; ``offset`` of the piece in the sequence,
    gapless from 0.

    ``tokenizer`` is the path of a tokenizer file on every machine, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  NULL and empty texts have
    the end token alone.  Repeated documents are packed once for each row.  Other columns are
    left out.  Sequence numbers are unique but not consecutive.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(
        "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")])
    last = int(end).to_bytes(4, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(path)
        number = TaskContext.get().partitionId() << ID_BITS
        keys, tokens, held, arrow = [], [], 0, None

        def flush():
            nonlocal number
            key = pa.concat_arrays(keys)
            fields = [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                      ("sequence_id", pa.int64()), ("offset", pa.int64())]
            out, number = _pack(key, tokens, length, number, pa.schema([("doc_id", key.type), *fields]))
            return out

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                encoded = [ids + last for ids in cache.encode(utf8(part["text"]))]
                keys.append(part["doc_id"])
                tokens += encoded
                held += sum(map(len, encoded)) // 4
                if held >= block_tokens:
                    yield flush()
                    keys, tokens, held = [], [], 0
        if tokens:
            yield flush()

    return docs.mapInArrow(pack_partition, schema)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the tokens of every document lie in the packed sequences."""
    return pack(read_table(spark, source_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
