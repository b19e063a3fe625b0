"""Find phrases whose words belong together.

Phrases are counted by weighted acyclic automata: states are the beginnings of phrases, arcs
are words, and a state's weight tells how often its phrase occurs.  Every task sorts the
three-word runs of its texts and builds the automaton of each share from them.  Their paths meet
in ranges of prefixes, where those of all shares are united and their weights summed.  The
automaton is then composed with itself to look up how often the parts of a phrase occur.

The ranges come from a small sample of the texts, which evens out their sizes and changes no
result: they may end amid the phrases of a frequent word.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.llm.near_duplicates import WordHasher
from wharf.llm.rows import column, release_memory, utf8, utf8_slices
from wharf.tables import read_table
from wharf.workspace import fresh_workspace

MIN_COUNT = 10
COVERED_PERCENT = 50
TOP = 2000
SHARE_BYTES = 4_000_000
READ_BYTES = 250_000
SAMPLED_TEXTS = 2_000
SAMPLED_PATHS = 20_000
UNKNOWN = "und"
SCALE = 1_000_000

# A-Z in lower case; marks and line ends that close a piece become line feeds.
_LOWER = bytes(10 if c in b".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
PATHS = "range int, lang string, w1 bigint, w2 bigint, w3 bigint, n bigint, word string"


class Automaton:
    """A weighted acyclic automaton over phrases, from paths in sorted order.

    ``paths`` holds one array for each word of a path, 0 behind the end of shorter ones.  The
    states of a depth are the runs of paths that begin alike: ``states(depth)`` gives where they
    begin and their weights.
    """

    def __init__(self, paths: list[np.ndarray], weights: np.ndarray):
        self.paths, self.weights = paths, weights
        self.changes = []
        new = np.zeros(len(weights), bool)
        new[:1] = True
        for labels in paths:
            new = new.copy()
            new[1:] |= labels[1:] != labels[:-1]
            self.changes.append(new)

    def states(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        begins = np.flatnonzero(self.changes[depth])
        return begins, np.add.reduceat(self.weights, begins) if len(begins) else self.weights[:0]


def places(paths: list[np.ndarray], bounds: np.ndarray) -> np.ndarray:
    """For each path, how many of the sorted ``bounds`` (a path in each row) it does not come before."""
    if len(paths) == 1:
        return np.searchsorted(bounds[:, 0], paths[0], "right")
    out = np.searchsorted(bounds[:, 0], paths[0], "left")
    equal = np.flatnonzero(np.isin(paths[0], bounds[:, 0]))
    equal = equal[np.argsort(paths[0][equal], kind="stable")]
    firsts = np.unique(bounds[:, 0])
    edges = np.searchsorted(paths[0][equal], firsts), np.searchsorted(paths[0][equal], firsts, "right")
    for first, a, b in zip(firsts, *edges):
        if a < b:
            rows = equal[a:b]
            out[rows] += places([x[rows] for x in paths[1:]], bounds[bounds[:, 0] == first][:, 1:])
    return out


def _read_words(texts: list[bytes | None], hasher: WordHasher):
    """The texts in one, and the hashes, places and pieces of all words, and how many each text has.

    A quarter of a megabyte is read at a time, as that takes many times its size.
    """
    read, parts, at, breaks, begin, size = [], [], 0, 0, 0, 0
    for i, text in enumerate(texts):
        size += len(text or b"") + 1
        if size < READ_BYTES and i < len(texts) - 1:
            continue
        some = [t or b"" for t in texts[begin:i + 1]]
        joined = b"\n".join([*some, b""]).translate(_LOWER)
        words, begins = hasher(joined)
        ends = np.searchsorted(begins, np.cumsum([len(t) + 1 for t in some]))
        closed = np.flatnonzero(np.frombuffer(joined, np.uint8) == 10)
        parts.append((words.view(np.int64), begins + at, np.searchsorted(closed, begins) + breaks, np.diff(ends, prepend=0)))
        read.append(joined)
        at, breaks, begin, size = at + len(joined), breaks + len(closed), i + 1, 0
    return b"".join(read), *(np.concatenate(x) for x in zip(*parts))


def share_automaton(langs: np.ndarray, texts: list[bytes | None], hasher: WordHasher) -> tuple[Automaton, list]:
    """The automaton of some texts, whose paths are a language and up to three words.

    Also returns the text of a path's first word where that word's paths begin, else None.
    """
    joined, words, begins, piece, counts = _read_words(texts, hasher)
    lang = np.repeat(langs, counts)
    second, third = np.zeros_like(words), np.zeros_like(words)
    second[:-1] = np.where(piece[1:] == piece[:-1], words[1:], 0)
    third[:-2] = np.where(piece[2:] == piece[:-2], words[2:], 0)
    order = np.lexsort((third, second, words, lang))
    runs = Automaton([x[order] for x in (lang, words, second, third)], np.ones(len(order), np.int64))
    at, weights = runs.states(3)
    automaton = Automaton([x[at] for x in runs.paths], weights)
    first, _ = automaton.states(1)
    ends = np.append(begins, len(joined))
    spelled = np.full(len(at), None, object)
    spelled[first] = [joined[a:b].split(None, 1)[0] for a, b in zip(
        ends[order[at[first]]].tolist(), ends[order[at[first]] + 1].tolist())]
    return automaton, spelled


def _paths(docs: DataFrame, bounds: np.ndarray | None) -> DataFrame:
    """The paths of the automata of all shares, see :data:`PATHS`, with the range of each."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        held, size = [], 0

        def share():
            langs = pa.chunked_array([b["lang"] for b, _ in held]).combine_chunks().dictionary_encode()
            automaton, word = share_automaton(langs.indices.to_numpy(), [t for _, texts in held for t in texts], hasher)
            lang, *words = automaton.paths
            ranges = np.zeros(len(lang), np.int32) if bounds is None else places(words, bounds).astype(np.int32)
            columns = [pa.array(ranges), langs.dictionary.take(pa.array(lang)), *map(pa.array, words),
                       pa.array(automaton.weights), pa.array(word, pa.binary()).cast(pa.string())]
            return pa.Table.from_arrays(columns, ["range", "lang", "w1", "w2", "w3", "n", "word"]).to_batches(20_000)

        for batch in batches:
            texts = utf8(batch["text"])
            begin = 0
            for i, text in enumerate(texts):
                size += len(text or b"")
                if size >= SHARE_BYTES or i == len(texts) - 1:
                    held.append((batch.slice(begin, i + 1 - begin), texts[begin:i + 1]))
                    begin = i + 1
                if size >= SHARE_BYTES:
                    yield from share()
                    held, size = [], 0
                    release_memory()
        if held:
            yield from share()
            held.clear()
            release_memory()

    return docs.mapInArrow(build, PATHS)


def _bounds(docs: DataFrame) -> np.ndarray | None:
    """Paths that cut all paths in ranges of similar sizes, from a sample of the texts."""
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for texts in filter(None, utf8_slices(batch["text"])):
                automaton, _ = share_automaton(np.zeros(len(texts), np.int64), texts, hasher)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in automaton.paths[1:]], ["w1", "w2", "w3"])

    texts = docs.sample(min(1.0, SAMPLED_TEXTS / max(1, docs.count())), 1).select("text")
    sampled = texts.mapInArrow(sample, "w1 bigint, w2 bigint, w3 bigint")
    rows = sorted(tuple(r) for r in sampled.orderBy(F.xxhash64("w1", "w2", "w3")).limit(SAMPLED_PATHS).collect())
    return np.array([rows[len(rows) * i // ranges] for i in range(1, ranges)]) if len(rows) > ranges > 1 else None


def _united(paths: DataFrame, min_count: int) -> DataFrame:
    """Phrases of one to three words that occur ``min_count`` times: lang, w1, w2, w3, n and word.

    w2 and w3 are NULL behind the end; ``word`` is the text of single words.  Rows without w1
    count the words of a language.
    """

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            place = batch["range"].to_numpy().astype(np.int64) << 32 | batch["lang"].dictionary_encode().indices.to_numpy()
            automaton = Automaton([place, *(batch[c].to_numpy() for c in ("w1", "w2", "w3"))], batch["n"].to_numpy())
            spelled = np.flatnonzero(batch["word"].is_valid().to_numpy(zero_copy_only=False))
            for depth in range(4):
                at, weights = automaton.states(depth)
                # States beside the end of a batch or range may go on elsewhere; their weights are summed below.
                ends = np.flatnonzero(np.diff(place[at])) if depth else np.arange(len(at))
                kept = weights >= min_count
                kept[[0, -1]] = kept[ends] = kept[np.minimum(ends + 1, len(at) - 1)] = True
                if depth > 1:
                    kept &= automaton.paths[depth][at] != 0
                begins, ends = at[kept], np.append(at[1:], batch.num_rows)[kept]
                rows = batch.take(pa.array(begins))
                none = pa.nulls(len(begins), pa.int64())
                word = pa.nulls(len(begins), pa.string())
                if depth == 1 and len(spelled):
                    first = spelled[np.minimum(np.searchsorted(spelled, begins), len(spelled) - 1)]
                    word = batch["word"].take(pa.array(first, mask=(first < begins) | (first >= ends)))
                words = [rows[c] if depth >= i else none for i, c in enumerate(("w1", "w2", "w3"), 1)]
                yield pa.RecordBatch.from_arrays([rows["lang"], *words, pa.array(weights[kept]), word],
                                                 ["lang", "w1", "w2", "w3", "n", "word"])

    keys = ["lang", "w1", "w2", "w3"]
    ranged = paths.repartition("range").sortWithinPartitions("range", *keys)
    states = ranged.mapInArrow(unite, "lang string, w1 bigint, w2 bigint, w3 bigint, n bigint, word string")
    return states.groupBy(*keys).agg(F.sum("n").alias("n"), F.max("word").alias("word")).where(
        (F.col("n") >= min_count) | F.col("w1").isNull())


def _score(a: str, left: str, right: str):
    """floor(SCALE * a * a / (left * right)) in exact numbers of up to 38 digits."""
    a, left, right = (f"cast({x} as decimal(19, 0))" for x in (a, left, right))
    return F.expr(f"cast({a} * {a} * {SCALE} as decimal(38, 0)) div cast({left} * {right} as decimal(38, 0))")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT, top: int = TOP,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two and three words of each language whose words belong together most.

    Texts are split at ``. , ; : ! ?`` and line ends, then into words at blanks and tabs, with A-Z
    in lower case; phrases do not reach over a split.  A phrase that occurs ``a`` times, at least
    ``min_count``, is cut in two parts that occur ``l`` and ``r`` times.  Its score is
    1,000,000 a a / (l r), rounded down, for the cut with the lowest score, the first of equal ones.
    Phrases are left out if a longer one holds them and occurs ``covered_percent`` percent as often.

    Columns: lang, rank (from 1), phrase, a, l, r, n (the words of the language) and score.  Ties
    go to the more frequent phrase, then to the first in byte order.  A NULL language counts as
    ``und``; NULL texts have no words.  Repeated rows count each time; other columns are left out.
    """
    docs = docs.select(F.coalesce(column(lang), F.lit(UNKNOWN)).alias("lang"), column(text).alias("text"))
    at = fresh_workspace(docs.sparkSession, "collocations")
    _united(_paths(docs, _bounds(docs)), min_count).write.parquet(at)
    states = docs.sparkSession.read.parquet(at)
    totals = states.where("w1 is null").select("lang", F.col("n").alias("total"))
    words = states.where("w1 is not null and w2 is null")
    pairs, triples = states.where("w2 is not null and w3 is null").drop("w3"), states.where("w3 is not null")

    def with_word(rows: DataFrame, place: int) -> DataFrame:
        own = words.select("lang", F.col("w1").alias(f"w{place}"), F.col("word").alias(f"t{place}"), F.col("n").alias(f"n{place}"))
        return rows.join(own, ["lang", f"w{place}"])

    def with_pair(rows: DataFrame, place: int) -> DataFrame:
        own = pairs.select("lang", F.col("w1").alias(f"w{place}"), F.col("w2").alias(f"w{place + 1}"),
                           F.col("n").alias(f"n{place}{place + 1}"))
        return rows.join(own, ["lang", f"w{place}", f"w{place + 1}"])

    longer = triples.select("lang", "w1", "w2", "n").union(triples.select("lang", "w2", "w3", "n"))
    longer = longer.groupBy("lang", "w1", "w2").agg(F.max("n").alias("longer"))
    free = pairs.join(longer, ["lang", "w1", "w2"], "left").where(
        F.coalesce(100 * F.col("longer") < covered_percent * F.col("n"), F.lit(True)))
    two = with_word(with_word(free, 1), 2).select(
        "lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), F.col("n").alias("a"), F.col("n1").alias("l"),
        F.col("n2").alias("r"), _score("n", "n1", "n2").alias("score"))
    three = with_pair(with_pair(with_word(with_word(with_word(triples, 1), 2), 3), 1), 2)
    cuts = F.array(*(F.struct(_score("n", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"),
                              F.col(right).alias("r")) for k, left, right in ((1, "n1", "n23"), (2, "n12", "n3"))))
    three = three.withColumn("cut", F.array_min(cuts)).select(
        "lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.union(three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 2000 phrases of each language of the documents."""
    return collocations(read_table(spark, source_dir, "documents"))
