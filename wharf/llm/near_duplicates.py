"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact: two texts whose sets of shingles reach the threshold always end up in one
group.

1. Two similar sets share several of the shingles with the least hashes of each.  Every set
   lists a few more of those than it must and then leaves out as many of the most frequent
   ones, so passages that many texts quote do not make them candidates.  Most documents share
   none of the others and drop out here.
2. Candidates are connected into clusters, and each cluster is searched on its own: for every
   set, the documents that occur in enough of the inverted lists of its shingles are found by
   merging the short lists and probing the long ones by binary search (DivideSkip).  Large
   clusters are cut into blocks that tasks compare two at a time.
3. Links are contracted to components.  Equal sets count as one text all along, and texts
   known to be connected are not compared again, so groups are never expanded into pairs.

Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.llm.components import components
from wharf.llm.rows import column, release_memory, unused_name, utf8_slices
from wharf.tables import read_table
from wharf.workspace import fresh_workspace

BLOCK_SHINGLES = 1_500_000
CHUNK_BYTES = 250_000
LIST_COST = 0.01  # weight of a list's length, by its log, in how many lists count as long
PROBE_COST = 50  # entries merged in the time of one probe
SPARE = 10  # of so many shingles, one more is listed, and the most frequent one left out

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPACE = b" \t\n\r\x0b\f"
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * _MIX[1]
    return values ^ (values >> np.uint64(32))


class WordHasher:
    """64-bit hashes of all words of a text at once.

    A word's hash is the sum of random values of its bytes, each times a power for its place.
    Sums over a whole text, taken once, give that of each word by subtraction.
    """

    def __init__(self):
        self.values = _mixed(np.arange(1, 257, dtype=np.uint64) * _MIX[0])
        self.values[list(_SPACE)] = 0
        self.space = np.zeros(256, bool)
        self.space[list(_SPACE)] = True
        self.powers = self.inverse = np.ones(1, np.uint64)

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of the words and where each begins."""
        if len(text) >= len(self.powers):
            size = max(1 << 16, 2 * len(text))
            self.powers, self.inverse = (
                np.multiply.accumulate(np.full(size, x, np.uint64)) for x in (_MIX[0], pow(int(_MIX[0]), -1, 1 << 64)))
        read = np.frombuffer(text, np.uint8)
        edges = np.flatnonzero(np.diff(self.space[read], prepend=True, append=True))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[read] * self.powers[:len(read)])])
        starts, ends = edges[::2], edges[1::2]
        return _mixed((sums[ends] - sums[starts]) * self.inverse[starts]), starts


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_sets(texts: list[bytes | None], words_per_shingle: int, hasher: WordHasher) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words_per_shingle`` words.

    A shorter text is one shingle; one without words has none.
    """
    out: list[np.ndarray] = []
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size < CHUNK_BYTES):
            size += len(texts[end] or b"") + 1
            end += 1
        lengths = np.array([len(t or b"") + 1 for t in texts[at:end]])
        words, begins = hasher(b"\n".join(t or b"" for t in texts[at:end]).translate(_LOWER))
        bounds = [0, *np.searchsorted(begins, np.cumsum(lengths)).tolist()]
        rolled = _rolled(words, words_per_shingle)
        for a, b in zip(bounds, bounds[1:]):
            short = b - a < words_per_shingle
            out.append(_rolled(words[a:b], b - a) if short else _distinct(rolled[a:b - words_per_shingle + 1]))
        at = end
    return out


def _rolled(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    count = max(0, len(words) - width + 1) if width else 0
    rolled = np.full(count, width, np.uint64)
    for i in range(width):
        rolled = (rolled + words[i:i + count]) * _MIX[0]
        rolled ^= rolled >> np.uint64(31)
    return _mixed(rolled)


def size_bands(percent: int) -> list[int]:
    """Where bands of set sizes begin; similar sets lie in the same band or in neighbouring ones."""
    step, sizes = max(1.3, 100 / percent + 0.05), [1]
    while sizes[-1] < 1 << 31:
        sizes.append(max(sizes[-1] + 1, math.ceil(sizes[-1] * step)))
    return sizes


def least_common(size: int, percent: int) -> int:
    """Shingles that a set of this size shares with any similar one, at least."""
    return -(-percent * size // 100)


def listed(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The least shingles of a set: so many that similar sets list 1 + size // SPARE in common, by the smaller size."""
    size = len(shingles)
    return shingles[:size - least_common(size, percent) + 1 + size // SPARE]


def similar(common, size_a, size_b, percent: int):
    """Whether the Jaccard similarity is at least ``percent`` / 100."""
    return 100 * common >= percent * (size_a + size_b - common)


class Index:
    """Inverted lists of a block of sets: for each shingle, the sets that hold it, in order."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        tokens, lists = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        self.keys = np.sort(lists * len(sets) + owner)  # list and set in one number
        self.owners = self.keys % len(sets)
        self.begins = np.searchsorted(self.keys, np.arange(len(tokens) + 1) * len(sets))
        self.tokens = tokens

    def search(self, shingles: np.ndarray, percent: int, wanted) -> np.ndarray:
        """The sets similar to ``shingles`` of those for which ``wanted`` is true."""
        least = least_common(len(shingles), percent)
        at = np.searchsorted(self.tokens, shingles)
        at = at[self.tokens[np.minimum(at, len(self.tokens) - 1)] == shingles]
        if len(at) < least:
            return at[:0]
        lengths = self.begins[at + 1] - self.begins[at]
        at = at[np.argsort(lengths, kind="stable")]
        long = min(least - 1, int(least / (LIST_COST * math.log2(lengths.max() + 1) + 1)))
        short, long_lists = at[:len(at) - long], at[len(at) - long:]
        counts = self._merged(short)
        found = np.flatnonzero(counts >= least - long)
        found = found[wanted(found)]
        if len(found) * long * PROBE_COST > lengths.sum():  # so many candidates that merging is cheaper
            common = counts[found] + self._merged(long_lists)[found]
        else:
            keys = long_lists[:, None] * len(self.sizes) + found
            places = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            common = counts[found] + (self.keys[places] == keys).sum(0)
        return found[similar(common, len(shingles), self.sizes[found], percent)]

    def _merged(self, lists: np.ndarray) -> np.ndarray:
        """For each set, in how many of the lists it occurs."""
        parts = [self.owners[a:b] for a, b in zip(self.begins[lists].tolist(), self.begins[lists + 1].tolist())]
        return np.bincount(np.concatenate(parts), minlength=len(self.sizes)) if parts else np.zeros(len(self.sizes), int)


def link_block(ids: list[int], sets: list[np.ndarray], sides: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that connect the similar sets of a block, or of two blocks with each other.

    ``sides`` tells the block of each set.  Only links between sets that are not yet connected
    are returned.
    """
    sides = np.array(sides)
    mixed = sides.min() != sides.max()
    group = np.arange(len(ids))  # the component of each set, kept exact for whole arrays
    index, links = Index(sets), []
    for i, shingles in enumerate(sets):
        if mixed and sides[i] == sides.min():
            continue
        for j in index.search(shingles, percent, lambda x: (group[x] != group[i]) & (
                (sides[x] != sides[i]) if mixed else (x < i))).tolist():
            a, b = group[i], group[j]
            if a != b:
                links.append((ids[i], ids[j]))
                group[group == max(a, b)] = min(a, b)
    return links


def _set_id(shingles: np.ndarray) -> int | None:
    """A signed 64-bit hash of a whole set; None for the empty set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Arrays of hashes as rows of signed numbers."""
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def _fingerprints(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, version, n_shingles, ``set_id`` (equal for equal sets) and the listed shingles of every text."""

    def read(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in texts:
            found = []
            for part in utf8_slices(batch):
                sets = shingle_sets(part, words, hasher)
                found.append(pa.StructArray.from_arrays(
                    [pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_set_id, sets), pa.int64()),
                     _lists([listed(s, percent) for s in sets])], ["n_shingles", "set_id", "listed"]))
            yield pa.concat_arrays(found)
            del found, sets
            release_memory()

    result = F.arrow_udf(read, "n_shingles bigint, set_id bigint, listed array<bigint>")(F.col("text"))
    return docs.withColumn("r", result).select("doc_id", F.xxhash64("text").alias("version"), "r.*")


def _candidates(prints: DataFrame, percent: int) -> DataFrame:
    """Clusters of sets that may be similar: ``node``, a set_id, and ``root``.

    A set leaves out fewer of its most frequent shingles than it has in common with any similar
    set, so the rarest one that two similar sets both list always stays in both lists.
    """
    listed = prints.where("set_id is not null").select("set_id", "n_shingles", F.explode("listed").alias("shingle"))
    shared = listed.groupBy("shingle").agg(
        F.count("*").alias("rows"), F.min("set_id").alias("least"), F.max("set_id").alias("most"))
    shared = shared.where("least < most").select("shingle", "rows")
    held = listed.join(shared, "shingle").groupBy("set_id", "n_shingles", "shingle").agg(F.max("rows").alias("rows"))
    frequent_first = Window.partitionBy("set_id").orderBy(F.desc("rows"), "shingle")
    smallest_partner = F.ceil(F.col("n_shingles") * percent / 100)
    held = held.withColumn("place", F.row_number().over(frequent_first)).where(
        F.col("place") > F.floor(smallest_partner / SPARE)).select("set_id", "shingle").checkpoint()
    least = held.groupBy("shingle").agg(F.min("set_id").alias("least"))
    return components(held.join(least, "shingle").where("set_id <> least").select("set_id", "least"))


def _links(docs: DataFrame, prints: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of set_ids that connect all similar sets of each cluster."""
    bands = F.array(*map(F.lit, size_bands(percent)))

    def read(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in texts:
            found = []
            for part in utf8_slices(batch):
                sets = shingle_sets(part, words, hasher)
                found.append(pa.StructArray.from_arrays(
                    [pa.array(map(_set_id, sets), pa.int64()), _lists(sets)], ["set_id", "shingles"]))
            yield pa.concat_arrays(found)
            del found, sets
            release_memory()

    one = prints.where("set_id is not null").join(clusters.withColumnRenamed("node", "set_id"), "set_id").groupBy(
        "set_id", "root").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"))
    # A set meets partners in its own band of sizes, and larger ones in the next if they reach it.
    one = one.withColumn("first", F.size(F.filter(bands, lambda size: size <= F.col("size"))))
    one = one.withColumn("band", F.explode(F.when(
        100 * F.col("size") >= percent * F.element_at(bands, F.col("first") + 1),
        F.array("first", F.col("first") + 1)).otherwise(F.array("first"))))
    blocks = one.groupBy("root", "band").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"), F.count("*").alias("sets")).where("sets > 1")
    placed = one.join(blocks, ["root", "band"]).withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    placed = placed.select("doc_id", "set_id", F.struct(
        "root", "band", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).alias("task"), "own")
    per_set = placed.groupBy("doc_id", "set_id").agg(F.collect_list(F.struct("task", "own")).alias("tasks"))
    # Rows that repeat a doc_id may hold other texts, hence the comparison of set_id.
    rows = docs.join(per_set, "doc_id").withColumn("r", F.arrow_udf(read, "set_id bigint, shingles array<bigint>")("text"))
    rows = rows.where("r.set_id = set_id").select("set_id", F.explode("tasks").alias("t"), "r.shingles").select(
        "t.task.*", "t.own", "set_id", "shingles")
    rows = rows.repartition("root", "band", "a", "b").sortWithinPartitions("root", "band", "a", "b", "set_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def unpacked():
            for batch in batches:
                keys = zip(*(batch[c].to_pylist() for c in ("root", "band", "a", "b")))
                values, offsets = batch["shingles"].values.to_numpy().view(np.uint64), batch["shingles"].offsets.to_numpy()
                for key, own, set_id, at, end in zip(keys, batch["own"].to_pylist(), batch["set_id"].to_pylist(),
                                                     offsets[:-1].tolist(), offsets[1:].tolist()):
                    yield key, own, set_id, values[at:end].copy()

        for _, members in groupby(unpacked(), lambda row: row[0]):
            _, sides, ids, sets = zip(*members)
            if links := link_block(ids, sets, sides, percent):
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return rows.mapInArrow(compare, "a bigint, b bigint")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, version (a hash of the text), n_shingles and ``root``, equal for all rows of a group.

    Rows without shingles have no root.
    """
    at = fresh_workspace(docs.sparkSession, "near_duplicates")  # also sets the checkpoint folder up
    _fingerprints(docs, words, percent).write.parquet(at)
    prints = docs.sparkSession.read.parquet(at)
    groups = components(_links(docs, prints, _candidates(prints, percent), words, percent))
    return prints.drop("listed").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """The near-duplicate group of every document: ``doc_id``, ``n_shingles``, ``component_id``.

    Texts are compared by their distinct runs of ``words`` words, split at ASCII white space
    with A-Z in lower case; two are linked if their Jaccard similarity is at least
    ``percent`` / 100.  ``component_id`` is the smallest ``doc_id`` that links reach.  NULL
    texts and texts without words have no shingles and stay alone.  Rows with the same
    ``doc_id`` are compared as texts of their own.  ``doc_id`` is an integer column; other
    columns are left out.  Intermediate tables are kept in the session's checkpoint folder.
    """
    rooted = _grouped(docs.select(column(doc_id).alias("doc_id"), column(text).alias("text")), words, percent)
    least = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """The documents without near duplicates of others: of each group, one row with its smallest ``doc_id`` stays.

    A NULL ``doc_id`` counts as the greatest.  Rows whose texts have no words all stay.
    """
    key, version, copies = (unused_name(docs, name) for name in ("kept_id", "version", "copies"))
    rooted = _grouped(docs.select(column(doc_id).alias("doc_id"), column(text).alias("text")), words, percent)
    rows = rooted.groupBy("root", "doc_id", "version").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "version", "copies")).alias("first")
    kept = rows.where("root is not null").groupBy("root").agg(first).select("first.doc_id", "first.version", "first.copies")
    kept = kept.union(rows.where("root is null").select("doc_id", "version", F.lit(1)))
    kept = kept.toDF(key, version, copies).checkpoint()
    found = docs.join(kept, column(doc_id).eqNullSafe(F.col(key)) & (F.xxhash64(column(text)) == F.col(version)))
    if not kept.where(F.col(copies) > 1).isEmpty():  # rows that repeat both id and text
        repeated = found.where(F.col(copies) > 1).dropDuplicates([key, version])
        found = found.where(F.col(copies) == 1).union(repeated)
    return found.drop(key, version, copies)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, source_dir, "documents"), words=3, percent=90)
