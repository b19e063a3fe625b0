"""Group the spelling variants of words.

Two words are near if one inserted, deleted or replaced character turns one into the other.
Every word is marked with a terminator and turned round at every place (permuterm rotations).
A rotation without its edited character is a prefix that all words share which differ there
alone, so near words lie side by side once the rotations are sorted.  Such a group has at most
one word for each letter, however large the corpus is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.rows import column
from wharf.workspace import fresh_workspace

LETTERS = "[a-zÀ-ÿ]+"
END = "$"
MIN_LETTERS = 5
MIN_COUNT = 3
MORE = 2  # a word's form is at least so many times as frequent

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_occurrences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a row for every word of its texts in the column ``word``, in place of the text.

    Words are runs of Latin letters, with A-Z in lower case.  NULL texts have none.
    """
    kept = [column(c) for c in docs.columns if c.lower() not in {text.lower(), "word"}]
    words = F.regexp_extract_all(F.translate(column(text), _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select(*kept, F.explode(words).alias("word"))


def count_words(occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for words that are long and frequent enough."""
    long = occurrences.where(F.length("word") >= min_letters)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _rotations(words: DataFrame) -> DataFrame:
    """All rotations of the marked words: ``prefix``, and ``held``, whose word it is and how.

    ``skips`` rotations lack a character of the word.  Leaving out any letter of a run of equal
    ones gives the same word, so only the ``first`` of a run counts as inserted or deleted.
    """
    word, size = F.col("word"), F.length("word")

    def rotation(at: Column, skipped: int) -> Column:
        return F.concat(F.substr(word, at + skipped), F.lit(END), F.substr(word, F.lit(1), at - 1))

    def letter(at: Column) -> Column:
        return F.substr(word, at, F.lit(1))

    skipping = F.transform(F.sequence(F.lit(1), size), lambda at: F.struct(
        rotation(at, 1).alias("prefix"), F.lit(True).alias("skips"),
        ((at == 1) | (letter(at) != letter(at - 1))).alias("first")))
    whole = F.transform(F.sequence(F.lit(1), size + 1), lambda at: F.struct(
        rotation(at, 0).alias("prefix"), F.lit(False).alias("skips"), F.lit(False).alias("first")))
    rows = words.select("word", "n", F.explode(F.concat(skipping, whole)).alias("r"))
    return rows.select("r.prefix", F.struct((-F.col("n")).alias("less"), "word", "r.skips", "r.first").alias("held"))


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` with near ones: their number ``n_near`` and the most
    frequent of them, ``near`` with its count ``near_n`` (of equally frequent ones the first in
    code-point order)."""
    groups = _rotations(words).groupBy("prefix").agg(F.sort_array(F.collect_list("held")).alias("group"))

    def near(a: Column, b: Column) -> Column:
        return F.when(a.skips & b.skips, a.word != b.word).otherwise(a["first"] | b["first"])

    seen = groups.where(F.size("group") > 1).select(F.explode(F.transform("group", lambda own: F.struct(
        own.word.alias("word"), F.filter("group", lambda other: near(own, other)).alias("others")))).alias("g"))
    seen = seen.where(F.size("g.others") > 0).select(
        "g.word", F.size("g.others").alias("others"), F.element_at("g.others", 1).alias("best"))
    seen = seen.groupBy("word").agg(
        F.sum("others").alias("n_near"), F.min(F.struct("best.less", "best.word")).alias("best"))
    return seen.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.less")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.

    Forms are at least twice as frequent as their words, so chains are short and have no loops;
    every round doubles the part of a chain that is known.
    """
    spark = forms.sparkSession
    known = forms.select("word", F.col("form").alias("root"))
    while True:
        at = fresh_workspace(spark, "spelling")
        known.write.parquet(at)
        known = spark.read.parquet(at)
        further = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if known.join(further, "root", "left_semi").isEmpty():
            return known
        known = known.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, more: int = MORE) -> DataFrame:
    """Forms and roots of ``words``, a table of distinct words (``word``) with counts (``n``).

    A word's ``form`` is its most frequent near word, if that is at least ``more`` times (2 or
    more) as frequent, else NULL; ``form_n`` is the form's count.  ``root`` is the last word that
    forms lead to, the word itself without one.  ``n_near`` counts the near words.  NULL and
    empty words are left out, and so are other columns; an empty table gives an empty one.
    """
    if more < 2:
        raise ValueError("forms must be at least twice as frequent as their words")
    spark = words.sparkSession
    at = fresh_workspace(spark, "spelling")
    words.where("word <> ''").select("word", F.col("n").cast("bigint").alias("n")).write.parquet(at)
    words = spark.read.parquet(at)
    at = fresh_workspace(spark, "spelling")
    formed = F.col("near_n") >= more * F.col("n")
    words.join(near_words(words), "word", "left").select(
        "word", F.when(formed, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("near_n")).alias("form_n")).write.parquet(at)
    found = spark.read.parquet(at)
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
