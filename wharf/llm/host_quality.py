"""Quality rules for documents, judged together with the host they come from.

A document fails by itself if it is very short or mostly repeats itself.  Softer signs of
junk (lines repeated, words drowned in symbols) also occur on good pages, so the host decides
how strong they must be: the failures of every host are aggregated, its rate is shrunk towards
the rate of all hosts with a beta prior fitted to the hosts and joined back to its documents.
The rarer failures are on a host, the more evidence one of its documents needs to be dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.rows import column, unused_name, utf8_slices, with_fields
from wharf.tables import read_table
from wharf.workspace import checkpoint_root

MIN_WORDS = 10
REPEAT_WINDOW = 5
LONG_TEXT = 20_000  # words
MAX_REPEATED_PERCENT = 20
MAX_SYMBOLS_PER_WORD = 0.5
MAX_REPEATED_LINES = 0.3
#: What is enough on hosts where at least half of the documents fail.
LEAST_SYMBOLS_PER_WORD = 0.1
LEAST_REPEATED_LINES = 0.3
PRIOR_STRENGTH = (1.0, 1000.0)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
FIELDS = [*COUNTS, "base_failed", "host_rate", "kept"]

_SPACE = b" \t\n\r\x0b\f"
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that begin no character


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``window`` words that occur at least twice in ``words``."""
    if len(words) > LONG_TEXT:
        return _repeated_words_of_long_text(words, window)
    windows = list(zip(*(words[i:] for i in range(window))))
    seen, twice = set(), set()
    if len(set(windows)) == len(windows):
        return 0
    for w in windows:
        (twice if w in seen else seen).add(w)
    total = end = 0
    for i, w in enumerate(windows):
        if w in twice:
            total += i + window - max(i, end)
            end = i + window
    return total


def _repeated_words_of_long_text(words: list[bytes], window: int) -> int:
    """As :func:`repeated_words`, in little memory: every window gets a number of its own."""
    numbers: dict[bytes, int] = {}
    own = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs = own
    for i in range(1, window):
        runs = np.unique(runs[:len(own) - i] * len(numbers) + own[i:], return_inverse=True)[1]
    change = np.zeros(len(own) + 1, np.int64)
    twice = np.flatnonzero(np.bincount(runs)[runs] > 1)
    change[twice] += 1
    change[twice + window] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one UTF-8 text; all 0 for NULL."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words), len(text.translate(None, _SPACE + _CONTINUATION)), len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words), len(lines),
    )


def _counts(texts: pa.Array) -> pa.Array:
    columns = zip(*(text_counts(text) for part in utf8_slices(texts) for text in part))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns] or [pa.array([], pa.int64())] * 6, COUNTS)


def _judged(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with counts and ``base_failed``."""
    out = with_fields(docs, F.arrow_udf(_counts, ", ".join(f"{c} bigint" for c in COUNTS))(column(text)), COUNTS)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return out.withColumn("base_failed", failed)


def _suspicious():
    """Softer signs of junk, strong enough to count as a failure of the host."""
    return (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words")) | (
        F.col("n_dup_lines") > MAX_REPEATED_LINES * F.col("n_lines"))


def _junk_for_its_host():
    """Whether the softer signs outweigh what the host's rate says for the document.

    A sign's weight grows with its square, against the odds that the host's documents are good.
    """
    needed = F.greatest(F.lit(1.0), F.sqrt((1 - F.col("host_rate")) / F.col("host_rate")))
    return (F.col("n_symbols") > LEAST_SYMBOLS_PER_WORD * needed * F.col("n_words")) | (
        F.col("n_dup_lines") > LEAST_REPEATED_LINES * needed * F.col("n_lines"))


def host_rates(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """One row per host: documents, failures of any rule, and the shrunk failure rate.

    The prior is the beta distribution whose mean and spread are those of the hosts' rates
    (method of moments, less the spread that sampling alone gives); few documents or
    uniform hosts pull a rate towards the mean.  Documents without a host form one host.
    """
    checkpoint_root(docs.sparkSession)
    judged = _judged(docs.select(column(host).alias("host"), column(text).alias("text")), "text")
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("documents"), F.sum((F.col("base_failed") | _suspicious()).cast("long")).alias("failures"),
    ).checkpoint()
    rate = F.col("failures") / F.col("documents")
    m = hosts.agg(F.sum("failures").alias("failures"), F.sum("documents").alias("documents"),
                  F.var_pop(rate).alias("spread"), F.avg(1 / F.col("documents")).alias("sampling")).first()
    mean = (m.failures + 0.5) / (m.documents + 1) if m.documents else 0.5
    noise = mean * (1 - mean)
    between = max((m.spread or 0.0) - noise * (m.sampling or 0.0), 1e-12)
    low, high = PRIOR_STRENGTH
    strength = min(max(noise / between - 1, low), high)
    return hosts.withColumn("host_rate", (F.col("failures") + F.lit(mean * strength)) / (F.col("documents") + strength))


def judge(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``docs`` with the counts of each text, ``base_failed``, ``host_rate`` and ``kept``.

    ``kept`` is false if the document fails by itself, or if it shows softer signs of junk that
    are strong enough given its host's shrunk failure rate.  Added columns replace columns of
    the same names.  NULL and empty texts have no words and fail.  Repeated documents are
    judged row by row and each counts for its host.
    """
    key = unused_name(docs, "joined_host")
    rates = host_rates(docs, text, host).select(F.col("host").alias(key), "host_rate")
    judged = _judged(docs, text)
    if "host_rate" in map(str.lower, judged.columns) and host.lower() != "host_rate":
        judged = judged.drop("host_rate")
    out = judged.join(rates, judged[f"`{host}`"].eqNullSafe(rates[key]), "left").drop(key)
    return out.withColumn("kept", ~F.col("base_failed") & ~_junk_for_its_host())


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that :func:`judge` keeps, with their own columns."""
    rows = docs.select(column(text).alias("text"), column(host).alias("host"),
                       F.struct(*map(column, docs.columns)).alias("document"))
    return judge(rows, "text", "host").where("kept").select("document.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    out = judge(read_table(spark, source_dir, "documents"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      "base_failed", "kept", "host_rate")
