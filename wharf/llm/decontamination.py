"""Find benchmark passages in training documents with suffix arrays.

Texts are compared as words: A-Z in lower case, everything but letters, digits and
non-ASCII characters separates.  A passage of ``window`` consecutive words of a benchmark
item (the whole item if it is shorter) that occurs in a document contaminates it.

Each task builds suffix arrays over shards of its own documents and binary-searches every
suffix of every item in them, so documents are never shuffled.  Words that no item uses
cannot lie inside a match; a shard keeps only stretches of item words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wharf.llm.rows import column, unused_name, utf8, with_fields
from wharf.tables import read_table
from wharf.workspace import checkpoint_root

WINDOW = 10
SHARD_WORDS = 1_000_000
BLOCK_BYTES = 8 << 20

FIELDS = ["n_words", "n_hit", "longest", "items", "hits", "matches"]
RESULT = (
    "n_words bigint, n_hit bigint, longest int, items array<string>, hits array<struct<start:int,end:int>>, "
    "matches array<struct<item_id:string,item_start:int,start:int,length:int>>"
)
ARROW_RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("longest", pa.int32()), ("items", pa.list_(pa.string())),
    ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("matches", pa.list_(pa.struct([("item_id", pa.string()), ("item_start", pa.int32()),
                                    ("start", pa.int32()), ("length", pa.int32())]))),
])

_SPLIT = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; none for NULL."""
    return text.translate(_SPLIT).split() if text else []


class _Numbers(dict):
    """Word numbers from 1; words that are not numbered count as 0."""

    def __missing__(self, word: bytes) -> int:
        return 0


class Items:
    """Benchmark items as numbered words, ready to be searched for."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int = WINDOW):
        texts = [(item_id, words) for item_id, text in items if (words := words_of(text))]
        self.ids = [item_id for item_id, _ in texts]
        self.numbers = _Numbers((w, n) for n, w in enumerate(dict.fromkeys(w for _, ws in texts for w in ws), 1))
        self.depth = max((len(ws) for _, ws in texts), default=0)
        self.shortest = min((min(window, len(ws)) for _, ws in texts), default=0)
        # All items in one array, each followed by -1, which equals no word of a document.
        sequences = [np.array([*map(self.numbers.__getitem__, ws), -1], np.int64) for _, ws in texts]
        self.words = np.concatenate([*sequences, np.full(1, -1, np.int64)])
        starts = np.cumsum([0, *map(len, sequences)])
        own = [(i, j, min(window, len(ws))) for i, (_, ws) in enumerate(texts)
               for j in range(len(ws) - min(window, len(ws)) + 1)]
        self.item, self.offset, self.window = np.array(own, np.int64).reshape(-1, 3).T
        self.at = starts[self.item] + self.offset


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, ordered by at least their first ``depth`` words.

    Prefix doubling: ranks by the first k words order the suffixes by their first 2k.
    """
    rank, known = words, 1
    while True:
        after = np.zeros_like(rank)
        after[:-known] = rank[known:]
        key = rank * (rank.max() + 1) + after if len(rank) > known else rank
        order = np.argsort(key, kind="stable")
        known *= 2
        changed = np.concatenate([[1], np.diff(key[order]) != 0]).astype(np.int64)
        if known >= depth or changed.all():
            return order
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(changed)


def _narrow(words, order, low, high, step, wanted, right):
    """Binary search, for many suffixes at once, of the word ``step`` places into [low, high)."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = words[np.minimum(order[np.minimum(middle, len(order) - 1)] + step, len(words) - 1)]
        up = open_ & ((found <= wanted) if right else (found < wanted))
        low = np.where(up, middle + 1, low)
        high = np.where(open_ & ~up, middle, high)
    return low


def search(words: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All places where a window of an item begins: item suffix, position, matching words.

    The last tells how many words agree from there on, at least the window.
    """
    order = suffix_array(words, items.depth)
    suffix = np.arange(len(items.at))
    low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(order))
    found = []

    def close(suffix, low, high, step):
        counts = high - low
        first = np.repeat(low - np.cumsum(counts) + counts, counts)
        found.append((np.repeat(suffix, counts), order[first + np.arange(counts.sum())], np.repeat(step, counts)))

    step = 0
    while len(suffix):
        wanted = items.words[items.at[suffix] + step]
        left = _narrow(words, order, low, high, step, wanted, False)
        right = _narrow(words, order, low, high, step, wanted, True)
        ended = items.window[suffix] <= step  # the rows that agree no further
        length = np.full(len(suffix), step)
        close(suffix[ended], low[ended], left[ended], length[ended])
        close(suffix[ended], right[ended], high[ended], length[ended])
        on = left < right
        suffix, low, high, step = suffix[on], left[on], right[on], step + 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _stretches(numbers: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Stretches of at least ``shortest`` words that items use."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], numbers != 0, [0]]).astype(np.int8)))
    return [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a >= shortest]


def _shard(kept: list[tuple[int, int, np.ndarray]], items: Items, results: list[dict]) -> None:
    """Search one shard of stretches (document, first word, word numbers) and note the matches."""
    words = np.concatenate([x for _, _, part in kept for x in (part, [0])])
    sizes = np.array([len(part) + 1 for _, _, part in kept])
    begins = np.cumsum(sizes) - sizes
    suffix, at, length = search(words, items)
    if not len(suffix):
        return
    stretch = np.searchsorted(begins, at, "right") - 1
    documents = np.array([d for d, _, _ in kept])[stretch]
    starts = np.array([s for _, s, _ in kept])[stretch] + at - begins[stretch]
    before = np.where(items.offset[suffix] > 0, items.words[items.at[suffix] - 1], -1)
    whole = (at == 0) | (words[at - 1] != before)  # does not continue an earlier match
    by = np.argsort(documents, kind="stable")
    for rows in np.split(by, np.flatnonzero(np.diff(documents[by])) + 1):
        r = results[documents[rows[0]]]
        r["at"] += [np.stack([starts[rows], starts[rows] + items.window[suffix[rows]]])]
        r["ids"].update(np.unique(items.item[suffix[rows]]).tolist())
        r["longest"] = max(r["longest"], int(length[rows].max()))
        r["matches"] += [
            {"item_id": items.ids[i], "item_start": j, "start": s, "length": n}
            for i, j, s, n in zip(*(x[rows[whole[rows]]].tolist() for x in (
                items.item[suffix], items.offset[suffix], starts, length)))
        ]


def _merged(pairs: np.ndarray) -> np.ndarray:
    """Overlapping or touching [start, end) stretches joined, in order."""
    starts, ends = pairs[:, np.argsort(pairs[0], kind="stable")]
    ends = np.maximum.accumulate(ends)
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return np.stack([starts[new], ends[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(ends) - 1]])]])


def find_items(texts: list[bytes | None], items: Items, earlier: list[dict] | None = None) -> list[dict]:
    """What of ``items`` occurs in each text, added to what ``earlier`` blocks of items gave."""
    results = [{"n_words": 0, "at": [], "ids": set(), "longest": 0, "matches": []} for _ in texts]
    kept, size = [], 0
    for d, text in enumerate(texts):
        words = words_of(text)
        results[d]["n_words"] = len(words)
        if items.shortest and len(words) >= items.shortest:
            numbers = np.fromiter(map(items.numbers.__getitem__, words), np.int64, len(words))
            for a, b in _stretches(numbers, items.shortest):
                kept.append((d, a, numbers[a:b]))
                size += b - a + 1
        if size >= SHARD_WORDS:
            _shard(kept, items, results)
            kept, size = [], 0
    if kept:
        _shard(kept, items, results)
    out = []
    for r, old in zip(results, earlier or [None] * len(results)):
        ids = {items.ids[i] for i in r["ids"]} - {None}
        at = r["at"]
        if old and old["hits"]:
            at = [*at, np.array([[h["start"] for h in old["hits"]], [h["end"] for h in old["hits"]]])]
        hits = _merged(np.concatenate(at, axis=1)) if at else np.zeros((2, 0), np.int64)
        out.append({
            "n_words": r["n_words"], "n_hit": int((hits[1] - hits[0]).sum()),
            "longest": max(r["longest"], old["longest"] if old else 0),
            "items": sorted(ids | set(old["items"] if old else ())),
            "hits": [{"start": a, "end": b} for a, b in hits.T.tolist()],
            "matches": [*(old["matches"] if old else ()), *r["matches"]],
        })
    return out


def _finder(broadcast):
    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return pa.array(find_items(utf8(texts), broadcast.value, earlier.to_pylist()), ARROW_RESULT)

    return F.arrow_udf(find, RESULT)


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the benchmark passages that each row's text holds.

    Added columns (they replace columns of the same names): ``n_words``; ``n_hit``, words
    inside matches; ``longest``, words of the longest verbatim match; ``items``, distinct ids
    of the items found, as sorted strings; ``hits``, the matched stretches of words;
    ``matches``, each verbatim match that cannot be extended, with its place in the item and
    in the document.

    The benchmark is searched for in blocks of about ``block_bytes`` of text, so that what
    tasks receive stays small; each further block is one more pass over the documents.
    NULL and empty texts hold no words and match nothing.  Repeated documents are judged row
    by row; repeated items count once; items without an id match but are not listed.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    items = benchmark.select(column(item_id).cast("string").alias("id"), column(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    held = unused_name(docs, "found")
    out = docs.withColumn(held, F.lit(None).cast(StructType.fromDDL(RESULT)))
    for block in range(blocks):
        if block:
            out = out.checkpoint()
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        find = _finder(spark.sparkContext.broadcast(Items([(r.id, r.text and r.text.encode()) for r in rows], window)))
        out = out.withColumn(held, find(column(text), column(held)))
    return with_fields(out, column(held), FIELDS).drop(held)


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns.

    Takes the options of :func:`contamination`.
    """
    rows = docs.select(column(text).alias("text"), F.struct(*map(column, docs.columns)).alias("document"))
    return contamination(rows, benchmark, **options).where("n_hit = 0").select("document.*")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and of which items."""
    found = contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
