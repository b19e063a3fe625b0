"""Score documents by how well each word can be told from the words on both sides.

Every word belongs to a class: frequent words have one of their own, others share classes by
their endings.  A small network reads the classes of the two words before and the two after a
masked word and predicts its class; how often the word occurs within its class, counted over
the whole corpus, gives the rest of its probability.  The sum of the log-probabilities of all
words is the document's pseudo-likelihood.

Every word of every document is trained on once: tasks train copies of the network on their own
rows and the copies are averaged, in several rounds that share out the positions.  The counts of
frequent words are sent to all tasks; those of the other words are joined to the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.rows import column, utf8
from wharf.tables import read_table
from wharf.workspace import fresh_workspace

SIDE = 2  # words seen on either side
OWN_CLASS = 127  # frequent words with a class of their own
ENDINGS = 64  # classes that other words share
KNOWN_WORDS = 50_000  # frequent words, whose counts every task holds
WIDTH = 24
ROUNDS = 2
BATCH = 4096
RATE = 0.5
COUNTED_WORDS = 300_000

FIELDS = ["n_words", "log_likelihood", "score"]
CLASSES = OWN_CLASS + ENDINGS
EDGE = CLASSES  # stands for what lies before the first and after the last word
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return text.translate(_LOWER).split() if text else []


def ending_class(word: bytes) -> int:
    """The class that words with the same last two bytes share."""
    return OWN_CLASS + xxhash.xxh3_64_intdigest(word[-2:]) % ENDINGS


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def counted():
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "count"])

        for batch in batches:
            for text in utf8(batch["text"]):
                found.update(words_of(text))
                if len(found) > COUNTED_WORDS:
                    yield counted()
                    found = Counter()
        yield counted()

    parts = docs.select("text").mapInArrow(count, "word binary, count bigint")
    return parts.groupBy(F.hex("word").alias("word")).agg(F.sum("count").alias("count"))


class Vocabulary(dict):
    """Class of every word, and the log-probability within it of frequent words.

    For other words the second value lacks the logarithm of the word's own count.
    """

    def __init__(self, frequent: list[tuple[bytes, int]], others: dict[int, int]):
        """``others``: for each shared class, the occurrences of words that are not ``frequent``."""
        super().__init__()
        sizes, shared = Counter(others), frequent[OWN_CLASS:]
        for word, n in shared:
            sizes[ending_class(word)] += n
        self.rest = {kind: (kind, -float(np.log(n))) for kind, n in sizes.items()}
        self.update((word, (i, 0.0)) for i, (word, _) in enumerate(frequent[:OWN_CLASS]))
        self.update((word, (c := ending_class(word), float(np.log(n / sizes[c])))) for word, n in shared)

    def __missing__(self, word: bytes) -> tuple[int, float]:
        return self.rest[ending_class(word)]


def learn_vocabulary(counts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary with the KNOWN_WORDS most frequent words, and the counts of all others."""
    frequent = counts.orderBy(F.desc("count"), "word").limit(KNOWN_WORDS).checkpoint().collect()
    if not frequent:
        return Vocabulary([], {}), counts
    last = frequent[-1]

    def classes(words: pa.Array) -> pa.Array:
        return pa.array([ending_class(bytes.fromhex(w)) for w in words.to_pylist()], pa.int32())

    rest = counts.where((F.col("count") < last["count"]) | ((F.col("count") == last["count"]) & (F.col("word") > last.word)))
    ends = rest.groupBy(F.substring("word", -4, 4).alias("ending")).agg(F.sum("count").alias("n"))
    totals = ends.groupBy(F.arrow_udf(classes, "int")("ending").alias("kind")).agg(F.sum("n").alias("n"))
    return Vocabulary([(bytes.fromhex(r.word), r["count"]) for r in frequent], {r.kind: r.n for r in totals.collect()}), rest


def _subtract_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Subtract each of ``values`` from its row of ``table``; rows may occur repeatedly."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    table[rows[first]] -= np.add.reduceat(values[order], first, axis=0)


class Network:
    """Predicts the class of a word from the classes around it."""

    SHAPES = [(2 * SIDE, CLASSES + 1, WIDTH), (WIDTH,), (WIDTH, CLASSES), (CLASSES,)]

    def __init__(self, weights: np.ndarray | None = None):
        sizes = [int(np.prod(s)) for s in self.SHAPES]
        if weights is None:
            weights = np.random.default_rng(1).normal(0, 0.1, sum(sizes)).astype(np.float32)
        self.weights = weights.copy()
        self.inputs, self.shift, self.outputs, self.bias = (
            part.reshape(shape) for part, shape in zip(np.split(self.weights, np.cumsum(sizes)[:-1]), self.SHAPES))

    def _read(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(sum(self.inputs[i][around[:, i]] for i in range(2 * SIDE)) + self.shift)
        scores = hidden @ self.outputs + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return hidden, scores

    def log_probability(self, around: np.ndarray, masked: np.ndarray) -> np.ndarray:
        """Log-probability of each masked class."""
        _, scores = self._read(around)
        chosen = scores[np.arange(len(masked)), masked]
        return chosen - np.log(np.exp(scores, out=scores).sum(axis=1))

    def train(self, around: np.ndarray, masked: np.ndarray, rate: float) -> None:
        """One gradient step on the mean log-probability."""
        hidden, scores = self._read(around)
        wrong = np.exp(scores, out=scores)
        wrong /= wrong.sum(axis=1, keepdims=True)
        wrong[np.arange(len(masked)), masked] -= 1
        wrong *= rate / len(masked)
        back = (wrong @ self.outputs.T) * (1 - hidden * hidden)
        self.outputs -= hidden.T @ wrong
        self.bias -= wrong.sum(axis=0)
        self.shift -= back.sum(axis=0)
        for i in range(2 * SIDE):
            _subtract_rows(self.inputs[i], around[:, i], back)


def windows(classes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The classes around each word of a document, and the word's own."""
    own = np.frombuffer(classes, np.uint8)
    padded = np.concatenate([np.full(SIDE, EDGE, np.uint8), own, np.full(SIDE, EDGE, np.uint8)])
    places = [i for i in range(2 * SIDE + 1) if i != SIDE]
    return np.stack([padded[i:i + len(own)] for i in places], axis=1), own


def _train_round(coded: DataFrame, network: Network, number: int, rounds: int) -> Network:
    """The average of copies trained by each task on its documents, weighted by their words.

    Each position of a document belongs to one of the ``rounds``.
    """
    weights, rate = network.weights, RATE / (1 + number)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held, size, seen = Network(weights), [], 0, 0
        for batch in batches:
            for classes in batch["classes"].to_pylist():
                around, masked = windows(classes)
                first = (number + len(masked)) % rounds
                held.append((around[first::rounds], masked[first::rounds]))
                size += len(held[-1][1])
                if size >= BATCH:
                    own.train(*map(np.concatenate, zip(*held)), rate)
                    held, size, seen = [], 0, seen + size
        if size:
            own.train(*map(np.concatenate, zip(*held)), rate * size / BATCH)
            seen += size
        if seen:
            values = own.weights.astype(np.float64) * seen
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(values)), pa.int32()), pa.array(values), pa.array(np.full(len(values), seen))],
                ["place", "value", "seen"])

    copies = coded.select("classes").mapInArrow(train, "place int, value double, seen bigint")
    mean = copies.groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).toArrow()
    if not mean.num_rows:
        return network
    return Network(mean["value"].to_numpy()[np.argsort(mean["place"].to_numpy())].astype(np.float32))


def pseudo_likelihood(docs: DataFrame, text: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """``docs`` without ``text``, with the pseudo-likelihood of each text under all of them.

    Added columns (they replace columns of the same names): ``n_words``; ``log_likelihood``, the
    sum over all words of the natural logarithm of their probability; ``score``, its mean per
    word.  NULL and empty texts have no words, a sum of 0 and score NULL.  Repeated documents
    each count.  Intermediate tables are kept in the session's checkpoint folder.
    """
    spark, folder = docs.sparkSession, fresh_workspace(docs.sparkSession, "masked_lm")
    kept = [column(c) for c in docs.columns if c.lower() not in (text.lower(), *FIELDS)]
    count_words(docs.select(column(text).alias("text"))).write.parquet(f"{folder}/counts")
    vocabulary, others = learn_vocabulary(spark.read.parquet(f"{folder}/counts"))
    vocabulary = spark.sparkContext.broadcast(vocabulary)

    def code(texts: pa.Array) -> pa.Array:
        known, classes, within, rare = vocabulary.value, [], [], []
        for text in utf8(texts):
            words = words_of(text)
            found = [*map(known.__getitem__, words)]
            classes.append(bytes([c for c, _ in found]))
            within.append(sum([p for _, p in found]))
            rare.append([*Counter([w for w in words if w not in known]).items()])
        return pa.StructArray.from_arrays(
            [pa.array(classes, pa.binary()), pa.array(within, pa.float64()), pa.array(rare, pa.map_(pa.binary(), pa.int64()))],
            ["classes", "within", "rare"])

    coded = docs.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("place"), F.arrow_udf(
        code, "classes binary, within double, rare map<binary,bigint>")(column(text)).alias("coded"))
    coded = coded.select("row", "place", "coded.*")
    coded.write.parquet(f"{folder}/coded")
    coded, network = spark.read.parquet(f"{folder}/coded"), Network()
    for number in range(rounds):
        network = _train_round(coded, network, number, rounds)
    weights = network.weights

    def read(classes: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Network(weights)
        for batch in classes:
            sums = []
            for document in batch.to_pylist():
                around, masked = windows(document)
                sums.append(sum(float(own.log_probability(around[i:i + BATCH], masked[i:i + BATCH]).sum())
                                for i in range(0, len(masked), BATCH)))
            yield pa.array(sums, pa.float64())

    # Words that occur once add log(1) = 0 and need no partner.
    own = others.where("count > 1").select(F.unhex("word").alias("word"), F.log("count").alias("own"))
    rare = coded.select("place", F.explode("rare").alias("word", "times")).join(own, "word")
    rare = rare.groupBy("place").agg(F.sum(F.col("times") * F.col("own")).alias("own"))
    total = F.col("within") + F.arrow_udf(read, "double")("classes")
    out = coded.select("row", "place", F.octet_length("classes").cast("long").alias("n_words"), total.alias("total"))
    out = out.join(rare, "place", "left").withColumn("log_likelihood", F.col("total") + F.coalesce("own", F.lit(0.0)))
    return out.select("row.*", "n_words", "log_likelihood", F.expr("log_likelihood / nullif(n_words, 0)").alias("score"))


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pseudo-likelihood of every document under the whole table."""
    return pseudo_likelihood(read_table(spark, source_dir, "documents").select("doc_id", "text"))
