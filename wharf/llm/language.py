"""Identify the language of texts: first its family, then the language within the family.

Texts are turned into counts of hashed character n-grams.  One-versus-rest linear models tell
families apart; within a family, linear support vector machines for each pair of languages
vote.  Related languages are thus separated by what distinguishes just these two.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.llm.rows import column, with_fields
from wharf.tables import read_table

EXAMPLES = 1000
FEATURES = 1 << 12
UNKNOWN = "und"

# ISO 639-1 codes of the larger language families; other languages form one more family.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "rm", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "or", "pa", "sd", "si", "ur"],
    "turkic": ["az", "kk", "ky", "tk", "tr", "tt", "ug", "uz"],
    "semitic": ["am", "ar", "he", "mt"],
    "uralic": ["et", "fi", "hu"],
}
_FAMILY = {language: family for family, languages in FAMILIES.items() for language in languages}


def features(text: str | None) -> np.ndarray:
    """Square roots of hashed counts of runs of one to three UTF-8 bytes, scaled to length 1.

    Letters count in lower case; ASCII characters that are no letters count as one blank.
    All zero for texts without letters.
    """
    if not text or not any(map(str.isalpha, text)):
        return np.zeros(FEATURES, np.float32)
    read = _BYTES[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)].astype(np.uint32)
    pairs = read[:-1] * 131 + read[1:]
    triples = pairs[:-1] * 131 + read[2:]
    counts = np.zeros(FEATURES, np.float32)
    for size, runs in enumerate((read, pairs, triples), 1):
        counts += np.bincount((runs * 2654435761 + size * 40503) >> 20, minlength=FEATURES)
    counts = np.sqrt(counts)
    return counts / np.linalg.norm(counts)


_BYTES = np.array([c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)], np.uint8)


def linear_svm(x: np.ndarray, positive: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> np.ndarray:
    """Weights, the last for a constant, that separate ``positive`` rows: squared hinge loss, gradient steps with momentum."""
    x = np.concatenate([x, np.ones((len(x), 1), x.dtype)], axis=1)
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ weights))
        speed = 0.9 * speed - 0.25 * (penalty * weights - (share * sign * slack) @ x)
        weights = weights + speed
    return weights


class LanguageModel:
    """Linear models for families and for pairs of languages within them."""

    def __init__(self, x: np.ndarray, languages: list[str]):
        labels = np.array(languages, object)
        families = np.array([_FAMILY.get(language, "other") for language in languages], object)
        self.families = sorted(set(families))
        self.members = {f: sorted(set(labels[families == f])) for f in self.families}
        models = [linear_svm(x, families == f) for f in self.families]
        self.pairs = [p for f in self.families for p in combinations(self.members[f], 2)]
        for a, b in self.pairs:
            both = (labels == a) | (labels == b)
            models.append(linear_svm(x[both], labels[both] == a))
        self.weights = np.stack(models) if models else np.zeros((0, FEATURES + 1), np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and how sure that is, from 0 to 1."""
        x = features(text)
        if not self.families or not x.any():
            return UNKNOWN, 0.0
        margins = self.weights[:, :-1] @ x + self.weights[:, -1]
        count = len(self.families)
        family = self.families[int(np.argmax(margins[:count]))]
        sure = 1 / (1 + np.exp(-4 * np.max(margins[:count]))) if count > 1 else 1.0
        votes = dict.fromkeys(self.members[family], 0.0)
        for (a, b), margin in zip(self.pairs, margins[count:]):
            if a in votes:
                p = 1 / (1 + np.exp(-4 * margin))
                votes[a], votes[b] = votes[a] + p, votes[b] + 1 - p
        best = max(votes, key=votes.get)
        return best, float(sure * (votes[best] / (len(votes) - 1) if len(votes) > 1 else 1.0))


def learn(docs: DataFrame, examples: int = EXAMPLES, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit a model to at most ``examples`` texts of each language, those with the least hashes.

    Rows without a language or without letters are left out; repeated texts count once.
    """
    def read(texts: pa.Array) -> pa.Array:
        return pa.array([features(t).tobytes() for t in texts.to_pylist()], pa.binary())

    labelled = docs.select(column(lang).alias("lang"), column(text).alias("text")).where(
        "lang is not null and text is not null").withColumn("h", F.xxhash64("text"))
    # Ranks are taken among hashes alone; only the chosen texts are read whole.
    # Without repeats there are no ties, so each task passes on only its first few of a language.
    ranked = labelled.select("lang", "h").distinct().withColumn(
        "n", F.dense_rank().over(Window.partitionBy("lang").orderBy("h"))).where(F.col("n") <= examples)
    limits = {r.lang: r.h for r in ranked.groupBy("lang").agg(F.max("h").alias("h")).collect()}
    if not limits:
        return LanguageModel(np.zeros((0, FEATURES), np.float32), [])
    chosen = F.lit(False)
    for language, most in limits.items():
        chosen = chosen | ((F.col("lang") == language) & (F.col("h") <= most))
    rows = labelled.where(chosen).dropDuplicates(["lang", "h"]).select(
        "lang", "h", F.arrow_udf(read, "binary")("text").alias("x")).orderBy("lang", "h").toArrow()
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, FEATURES)
    used = x.any(axis=1)
    return LanguageModel(x[used], [language for language, u in zip(rows["lang"].to_pylist(), used) if u])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of the same names.

    The prediction uses the whole text and nothing else.  It is ``und`` with score 0 for NULL
    and for texts without letters.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        found = [held.value.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["lang_pred", "score"])

    return with_fields(docs, F.arrow_udf(predict, "lang_pred string, score double")(column(text)), ["lang_pred", "score"])


def fold(doc_id: str, folds: int) -> Column:
    """A fold from 0 for each document, by a hash of its id."""
    return F.crc32(F.coalesce(column(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen a quarter of them."""
    docs = read_table(spark, source_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    return identify(docs, learn(docs.where("not held_out"))).select("doc_id", "held_out", "lang_pred", "score")
