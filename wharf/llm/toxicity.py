"""Score texts for toxicity with gradient-boosted trees over a few dense features.

Features are densities, so long texts are not suspicious by themselves: words of abuse, also
when letters are disguised, their nearness to the second person, capitals, punctuation and
obfuscation.  The lexicon holds common English words and, for whatever else a corpus is
written in, the word stems that best account for its texts labelled toxic.  Isotonic regression on rows that the trees have not seen turns their margin
into a probability.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.language import fold
from wharf.llm.rows import column, unused_name, with_fields
from wharf.tables import read_table
from wharf.workspace import checkpoint_root

LABELLED_ROWS = 50_000
LEXICON_ROWS = 10_000
STEM_LENGTHS = range(4, 9)
STEM_PRECISION = 0.8
STEM_TEXTS = 4
NEAR = 8  # words around an insult in which the second person counts

# Common English words of abuse.
INSULTS = """
    airhead arrogant bastard bitch bonehead buffoon bum clown coward crap creep cretin deadbeat degenerate
    despicable dimwit dirtbag disgrace disgusting dolt douchebag dumb dumbass dunce failure filth filthy fool
    freak garbage halfwit hateful hideous hypocrite idiot idiotic ignorant imbecile incompetent jackass jerk
    joke liar loser lowlife lunatic maggot moron moronic numbskull nutjob obnoxious parasite pathetic pest pig
    psycho rat repulsive retard retarded rotten rubbish savage scumbag scum shameful shithead sicko slime slob
    slut snake stupid subhuman sucker swine thug tosser traitor trash twat twit ugly useless vermin vile weakling
    weirdo whore wimp witless worm worthless wretch
""".split()
THREATS = "beat burn bury choke crush destroy die hang hurt kill murder punch shoot slap smash stab strangle".split()
PROFANITY = "arse arsehole ass asshole bloody bollocks bullshit cunt damn dick fuck fucked fucker fucking piss shit".split()
SECOND_PERSON = "you your yours yourself yourselves u ur".split()

FEATURES = ["stems", "stem_kinds", "insults", "insult_kinds", "threats", "profanity", "second_person", "near_second_person", "disguised",
            "capitals", "exclamations", "punctuation", "symbols", "digits", "words"]

_INSULTS, _THREATS, _PROFANITY, _YOU = map(frozenset, (INSULTS, THREATS, PROFANITY, SECOND_PERSON))
_WORDS = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W_]*[^\W\d_][@$!*0134578]+[^\W\d_][\w@$!*]*")
_LETTERS = str.maketrans("@$!013457", "asioieast")
_ABUSE = _INSULTS | _THREATS | _PROFANITY
_MASKED = {(w[0], w[-1], len(w)) for w in _INSULTS | _PROFANITY}


def word_stems(text: str | None) -> set[str]:
    """The beginnings of a text's words, at the lengths STEM_LENGTHS."""
    words = set(_WORDS.findall(text.lower())) if text else ()
    return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}


def text_features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The ``FEATURES`` of one text with a lexicon of stems; all 0 for NULL and empty texts."""
    if not text:
        return [0.0] * len(FEATURES)
    words = _WORDS.findall(text.lower())
    found = [(i, w) for i, w in enumerate(words) if w in _ABUSE] if not _ABUSE.isdisjoint(words) else []
    insults = [(i, w) for i, w in found if w in _INSULTS]
    near = sum(not _YOU.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i, _ in found)
    disguised = 0
    for token in _DISGUISED.findall(text):
        plain = token.lower().translate(_LETTERS)
        disguised += plain in _ABUSE or "*" in token and (plain[0], plain[-1], len(plain)) in _MASKED
    stems = [w[:k] for w in words for k in STEM_LENGTHS if w[:k] in lexicon and len(w) >= k] if lexicon else []
    n, size = max(len(words), 1), len(text)
    marks = [text.count(c) for c in "!?.,;:#*$%&"]
    return [
        100 * len(stems) / n, len(set(stems)), 100 * len(insults) / n, len({w for _, w in insults}), 100 * sum(w in _THREATS for _, w in found) / n,
        100 * sum(w in _PROFANITY for _, w in found) / n, 100 * sum(map(words.count, _YOU)) / n, 100 * near / n,
        100 * disguised / n, sum(map(str.isupper, words_in_capitals(text))) / n, 100 * marks[0] / size,
        100 * sum(marks[:6]) / size, 100 * sum(marks[6:]) / size, 100 * sum(map(text.count, "0123456789")) / size,
        math.log1p(len(words)),
    ]


def words_in_capitals(text: str) -> list[str]:
    """Words of at least two ASCII capitals."""
    return _CAPITALS.findall(text)


_CAPITALS = re.compile(r"\b[A-Z]{2,}\b")


def learn_stems(labelled: DataFrame) -> frozenset[str]:
    """The fewest word stems that account for the toxic rows of ``labelled`` (text, label).

    A stem qualifies if at least STEM_PRECISION of the texts with it are toxic, and is taken
    while it accounts for at least STEM_TEXTS texts that no other stem does.  ``labelled`` is
    a bounded sample: the stems of its toxic texts are weighed on the driver.
    """
    def read(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(word_stems(t)) for t in texts.to_pylist()], pa.list_(pa.string()))

    rows = labelled.select("label", F.xxhash64("text").alias("h"), F.arrow_udf(read, "array<string>")("text").alias("stems"))
    rows = rows.dropDuplicates(["h"]).select("label", "h", F.explode("stems").alias("stem")).checkpoint()
    pure = rows.groupBy("stem").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).where(
        (F.col("toxic") >= STEM_TEXTS) & (F.col("toxic") >= STEM_PRECISION * F.col("n")))
    texts = rows.where("label = 1").join(pure, "stem").groupBy("stem").agg(F.collect_list("h").alias("texts")).collect()
    texts, found = {r.stem: set(r.texts) for r in texts}, set()
    while texts:
        best = max(texts, key=lambda stem: (len(texts[stem]), len(stem), stem))
        known = texts[best]
        if len(known) < STEM_TEXTS:
            break
        found.add(best)
        texts = {stem: rest for stem, own in texts.items() if (rest := own - known)}
    return frozenset(found)


def score(docs: DataFrame, labels: DataFrame, train: str, text: str = "text", doc_id: str = "doc_id",
          label: str = "toxic", rows: int = LABELLED_ROWS) -> DataFrame:
    """``docs`` with ``score``, the probability of toxicity, and ``predicted``, 1 from 0.5 on.

    ``labels`` holds 0 or 1 per ``doc_id``; a model is fitted to documents for which the
    condition ``train`` on columns of ``docs`` holds, at most about ``rows`` of them, chosen by
    hashes of their ids, and its lexicon to at most about LEXICON_ROWS.  Three quarters grow the trees and the rest calibrate them.  Labels
    that are NULL are left out; without both labels the score is the mean label, or 0.
    NULL and empty texts are scored like any other text without words.  The two columns
    replace columns of the same names.  Repeated rows are scored alike.
    """
    checkpoint_root(docs.sparkSession)
    known = labels.select(column(doc_id).alias("id"), column(label).cast("double").alias("label")).where(
        "id is not null and label is not null").distinct()
    share = known.count() // LEXICON_ROWS + 1
    lexicon = learn_stems(docs.where(train).select(column(doc_id).alias("id"), column(text).alias("text")).join(
        known.where(F.pmod(F.xxhash64("id", F.lit(2)), F.lit(share)) == 0), "id"))

    def read(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t, lexicon) for t in texts.to_pylist()], pa.list_(pa.float64()))

    raw, rounded, calibrated = (unused_name(docs, name) for name in ("raw_margin", "rounded_margin", "calibrated"))
    x, kept = unused_name(docs, "x"), [c for c in docs.columns if c.lower() != text.lower()]
    out = docs.withColumn(x, F.arrow_udf(read, "array<double>")(column(text))).select(
        *map(column, kept), array_to_vector(column(x)).alias(x)).checkpoint()
    found = out.where(train).select(column(doc_id).alias("id"), column(x).alias("x")).join(known, "id")
    share = found.count() // rows + 1
    found = found.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)))
    found = found.repartition(8, "id").sortWithinPartitions("id").persist()
    counts = {r.label: r["count"] for r in found.where("part > 0").groupBy("label").count().collect()}
    if len(counts) < 2:
        value = F.lit(float(next(iter(counts), 0.0)))
    else:
        trees = GBTClassifier(featuresCol="x", labelCol="label", maxIter=20, maxDepth=4, stepSize=0.2, seed=1).fit(
            found.where("part > 0"))
        margin = F.round(vector_to_array("raw")[1], 2)
        judged = trees.setRawPredictionCol("raw").transform(found.where("part = 0")).groupBy(
            margin.alias("margin")).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
        steps = IsotonicRegression(featuresCol="margin", weightCol="weight").fit(judged)
        out = trees.setFeaturesCol(x).setRawPredictionCol(raw).setProbabilityCol("").setPredictionCol("").transform(out)
        out = steps.setFeaturesCol(rounded).setPredictionCol(calibrated).transform(
            out.withColumn(rounded, F.round(vector_to_array(column(raw))[1], 2)))
        value = F.least(F.greatest(column(calibrated), F.lit(0.0)), F.lit(1.0))
    found.unpersist()
    result = F.struct(value.alias("score"), (value >= 0.5).cast("int").alias("predicted"))
    return with_fields(out, result, ["score", "predicted"]).drop(x, raw, rounded, calibrated)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen the labels of a fifth of them."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 5) == 0)
    out = score(docs, read_table(spark, source_dir, "labels"), "not held_out")
    return out.select("doc_id", "held_out", "score", "predicted")
