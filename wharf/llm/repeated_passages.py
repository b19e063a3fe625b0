"""Remove passages that earlier documents hold already.

A window is a fixed number of consecutive words; windows are compared across all documents.
Each window is filed under the least hash of its short runs of words (its minimiser).  As
consecutive windows mostly share it, they travel together as one piece of text to the place
where all windows with that minimiser meet.  There they are sorted and counted.

Pieces stay where they are if no other document has one with the same minimiser.  Minimisers
that very many texts share are not gathered in one place: their windows are hashed one by
one, and Spark finds the first document of each by a partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.near_duplicates import WordHasher
from wharf.llm.rows import column, unused_name, utf8, with_fields
from wharf.tables import read_table
from wharf.workspace import fresh_workspace

WINDOW = 50
KEY_WORDS = 8
HOT_PIECES = 100_000  # texts whose pieces one minimiser may gather in one place
CHUNK_BYTES = 1_000_000
NO_ID = (1 << 63) - 1  # stands for a NULL id, behind all others

_MIX = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, put together from runs of powers of two."""
    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left ^ (left >> np.uint64(31))) + np.uint64(size)) * _MIX + right

    count = max(0, len(words) - width + 1)
    out, done, level, size = np.full(count, width, np.uint64), 0, words, 1
    while count and done < width:
        if width & size:
            out = joined(out, level[done:done + count])
            done += size
        level = joined(level[:-size], level[size:]) if len(level) > size else level[:0]
        size *= 2
    return (out ^ (out >> np.uint64(32))) * _MIX


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


class Words:
    """The words of several texts: their hashes, where they begin and which text they are of."""

    def __init__(self, texts: list[bytes | None], hasher: WordHasher):
        self.joined = b"\n".join(t or b"" for t in texts)
        self.hashes, self.begins = hasher(self.joined)
        self.ends = np.searchsorted(self.begins, np.cumsum([len(t or b"") + 1 for t in texts]))  # a text's last word + 1
        self.counts = np.diff(self.ends, prepend=0)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def windows(self, width: int) -> np.ndarray:
        """The first words of all windows that lie within one text."""
        starts = np.arange(max(0, len(self.hashes) - width + 1))
        return starts[self.ends[self.owner[starts]] - starts >= width]


def pieces(texts: list[bytes | None], hasher: WordHasher, window: int, key_words: int):
    """Runs of windows with one minimiser: text, first word in it, minimiser, and the run's words."""
    words = Words(texts, hasher)
    starts = words.windows(window)
    if not len(starts):
        return starts, starts, starts, []
    keys = least_of_each(run_hashes(words.hashes, key_words), window - key_words + 1)[starts].view(np.int64)
    owner = words.owner[starts]
    new = np.flatnonzero((np.diff(keys, prepend=keys[0]) != 0) | (np.diff(owner, prepend=-1) != 0))
    last = np.append(new[1:], len(starts)) - 1
    begins = np.append(words.begins, len(words.joined))
    cuts = zip(begins[starts[new]].tolist(), begins[starts[last] + window].tolist())
    first = starts[new] - (words.ends - words.counts)[owner[new]]
    return owner[new], first, keys[new], [words.joined[a:b] for a, b in cuts]


def _chunks(batch: pa.RecordBatch, name: str) -> Iterator[tuple[int, list[bytes | None]]]:
    """Texts of a batch, about a megabyte at a time, with the row of the first."""
    texts, at, size = utf8(batch[name]), 0, 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            yield at, texts[at:i + 1]
            at, size = i + 1, 0


def _piece_keys(docs: DataFrame, window: int, key_words: int) -> DataFrame:
    """The minimiser of every piece of ``docs`` (owner, version and text), once for each text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at, texts in _chunks(batch, "text"):
                row, _, key, _ = pieces(texts, hasher, window, key_words)
                order = np.lexsort((key, row))
                row, key = row[order], key[order]
                new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(key, prepend=0) != 0))
                rows = pa.array(row[new] + at)
                yield pa.RecordBatch.from_arrays(
                    [batch["owner"].take(rows), batch["version"].take(rows), pa.array(key[new], pa.int64())],
                    ["owner", "version", "key"])

    return docs.mapInArrow(read, "owner bigint, version bigint, key bigint")


def _pieces(docs: DataFrame, names: tuple[str, str, str], wanted: str, window: int, key_words: int) -> DataFrame:
    """The pieces of ``docs`` whose keys the column ``wanted`` lists: owner, version, first (word), key and piece."""
    owner, version, text = names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            batch = batch.filter(pa.compute.greater(pa.compute.list_value_length(batch[wanted]), 0))
            for at, texts in _chunks(batch, text):
                row, first, key, piece = pieces(texts, hasher, window, key_words)
                lists = batch[wanted].slice(at, len(texts))
                own, keys = pa.compute.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()
                kept = np.zeros(len(row), bool)
                for i, end in enumerate(np.searchsorted(row, np.arange(len(texts)), "right").tolist()):
                    begin = int(np.searchsorted(row, i))
                    a, b = np.searchsorted(own, [i, i + 1])
                    kept[begin:end] = np.isin(key[begin:end], keys[a:b])
                rows = pa.array(row[kept] + at)
                yield pa.RecordBatch.from_arrays(
                    [batch[owner].take(rows), batch[version].take(rows), pa.array(first[kept], pa.int64()),
                     pa.array(key[kept], pa.int64()), pa.array(piece, pa.binary()).filter(pa.array(kept))],
                    ["owner", "version", "first", "key", "piece"])

    return docs.mapInArrow(cut, "owner bigint, version bigint, first bigint, key bigint, piece binary")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables that hold all rows of their keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch["key"].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1]["key"][-1].as_py() != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _repeated(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Stretches of words in windows that a smaller owner holds too, from pieces sorted by key."""
    hasher = WordHasher()
    for table in _whole_groups(batches):
        if not table.num_rows:
            continue
        keys, owners = table["key"].to_numpy(), table["owner"].to_numpy()
        groups = _starts(keys)
        sizes = np.diff(groups, append=len(keys))
        shared = np.repeat(np.minimum.reduceat(owners, groups) < np.maximum.reduceat(owners, groups), sizes)
        if not shared.any():
            continue
        table, keys, owners = table.filter(pa.array(shared)), keys[shared], owners[shared]
        words = Words(table["piece"].to_pylist(), hasher)
        starts = words.windows(window)
        row = words.owner[starts]
        hashes = run_hashes(words.hashes, window)[starts]
        order = np.lexsort((hashes, keys[row]))
        same = np.flatnonzero(np.concatenate([[True], (np.diff(hashes[order]) != 0) | (np.diff(keys[row][order]) != 0)]))
        least = np.empty(len(order), np.int64)
        least[order] = np.repeat(np.minimum.reduceat(owners[row][order], same), np.diff(same, append=len(order)))
        found = np.flatnonzero(least < owners[row])
        if not len(found):
            continue
        new = np.flatnonzero(np.concatenate([[True], (np.diff(found) != 1) | (np.diff(row[found]) != 0)]))
        a, b = found[new], found[np.append(new[1:], len(found)) - 1]
        rows = row[a]
        offset = table["first"].to_numpy()[rows] - (words.ends - words.counts)[rows]
        yield pa.RecordBatch.from_arrays(
            [pa.array(owners[rows]), pa.array(table["version"].to_numpy()[rows]), pa.array(starts[a] + offset),
             pa.array(starts[b] + offset + window)], ["owner", "version", "begin", "end"])


def _repeated_one_by_one(found: DataFrame, window: int) -> DataFrame:
    """As :func:`_repeated`, for pieces of keys that too many pieces share, in any order."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            words = Words(batch["piece"].to_pylist(), hasher)
            starts = words.windows(window)
            rows = words.owner[starts]
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [taken["owner"], taken["version"], taken["key"], pa.array(run_hashes(words.hashes, window)[starts].view(np.int64)),
                 pa.array(taken["first"].to_numpy() + starts - (words.ends - words.counts)[rows])],
                ["owner", "version", "key", "hash", "begin"])

    windows = found.mapInArrow(spread, "owner bigint, version bigint, key bigint, hash bigint, begin bigint")
    at = fresh_workspace(found.sparkSession, "repeated_passages")
    windows.groupBy("key", "hash").agg(F.min("owner").alias("least"), F.max("owner").alias("most")).where(
        "least < most").drop("most").write.parquet(at)
    firsts = found.sparkSession.read.parquet(at)
    return windows.join(firsts, ["key", "hash"]).where("owner > least").select(
        "owner", "version", "begin", (F.col("begin") + window).alias("end"))


def repeated_stretches(docs: DataFrame, names: tuple[str, str, str], window: int = WINDOW,
                       key_words: int = KEY_WORDS, hot_pieces: int = HOT_PIECES) -> DataFrame:
    """Stretches of words that smaller owners hold: owner, version, begin and end (exclusive).

    ``names`` are the columns of ``docs`` with the owner and version (bigint, not NULL) and the
    text.  Stretches of one text may overlap.  Pieces travel only if another owner has one with
    the same minimiser.
    """
    spark = docs.sparkSession
    owner, version, text = names
    keys = _piece_keys(docs.select(column(owner).alias("owner"), column(version).alias("version"),
                                   column(text).alias("text")), window, key_words)
    at = fresh_workspace(spark, "repeated_passages")
    keys.groupBy("key").agg(F.min("owner").alias("least"), F.max("owner").alias("most"), F.count("*").alias("n")).where(
        "least < most").select("key", (F.col("n") > hot_pieces).alias("hot")).write.parquet(at)
    shared = spark.read.parquet(at)
    few, many = unused_name(docs, "few"), unused_name(docs, "many")
    wanted = keys.join(shared, "key").groupBy("owner", "version").agg(
        F.collect_set(F.when(~F.col("hot"), F.col("key"))).alias(few),
        F.collect_set(F.when(F.col("hot"), F.col("key"))).alias(many))
    # All columns of the texts go along here, so that Spark moves them once for both joins.
    wanted = wanted.withColumnsRenamed({"owner": owner, "version": version})
    found = docs.join(wanted, [owner, version])
    schema = "owner bigint, version bigint, begin bigint, end bigint"
    together = _pieces(found, names, few, window, key_words).repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: _repeated(batches, window), schema)
    if shared.where("hot").isEmpty():
        return together
    return together.union(_repeated_one_by_one(_pieces(found, names, many, window, key_words), window))


def without_repeated_passages(docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text",
                              key_words: int = KEY_WORDS, hot_pieces: int = HOT_PIECES) -> DataFrame:
    """``docs`` without the words of windows that also start in a document with a smaller id.

    Words are split at ASCII white space; those that stay are joined by one space.  Adds
    ``n_words``, the words before, and ``n_removed``.  Windows are judged on the texts as given.
    NULL texts stay NULL and have no words.  Repeats within a document, or between rows with the
    same id, stay.  Rows without an id count as later than all others.  ``doc_id`` is an integer
    column; other columns stay as they are, except for ones named like those added.
    """
    owner, version = unused_name(docs, "owner"), unused_name(docs, "version")
    docs = docs.withColumns({owner: F.coalesce(column(doc_id).cast("bigint"), F.lit(NO_ID)),
                             version: F.xxhash64(column(text))})
    found = repeated_stretches(docs, (owner, version, text), window, key_words, hot_pieces)
    found = found.groupBy("owner", "version").agg(F.collect_set(F.struct("begin", "end")).alias("found"))
    held = unused_name(docs, "found")
    found = found.select(F.col("owner").alias(owner), F.col("version").alias(version), F.col("found").alias(held))

    def remove(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, stretches in parts:
            kept, counts, removed = [], [], []
            for t, own in zip(utf8(texts), stretches.to_pylist()):
                words = t.split() if t else []
                counts.append(len(words))
                if own:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, [s["begin"] for s in own], 1)
                    np.add.at(change, [s["end"] for s in own], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(None if t is None else b" ".join(words))
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                ["kept", "n_words", "n_removed"])

    result = F.arrow_udf(remove, "kept string, n_words bigint, n_removed bigint")(column(text), column(held))
    cleaned = unused_name(docs, "cleaned")
    joined = docs.join(found, [owner, version], "left").withColumn(cleaned, result)
    joined = joined.withColumn(text, column(cleaned)["kept"])
    return with_fields(joined.drop(owner, version, held), column(cleaned), ["n_words", "n_removed"]).drop(cleaned)


def passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of every document without passages of 50 words that earlier ones hold."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return without_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
