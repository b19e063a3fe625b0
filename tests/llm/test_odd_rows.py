"""Every text operator on odd rows and on empty tables.  All texts are made up for the test."""

import pytest

from wharf.llm import (
    credentials, decontamination, host_quality, language, masked_lm, near_duplicates, packing, pseudonyms, toxicity,
)

LONG = " ".join(f"word{i}" for i in range(30_000))
TEXTS = [None, "", " \n\t", "one", "the quick brown fox jumps over the lazy dog again and again today", LONG, LONG]
SCHEMA = ("doc_id bigint, text string, lang string, source string, result string, found string, n_words string, "
          "score string, x string, host_rate string, kept string")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i else None, "s" if i % 2 else None, *"abcdefg") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, *rows[4][1:])], SCHEMA)


def benchmark(spark):
    return spark.createDataFrame([(1, "Jumps over the lazy dog, again and again today"), (2, None), (None, "one")],
                                 "item_id bigint, text string")


OPERATORS = {
    "contamination": lambda s, d: decontamination.contamination(d, benchmark(s)),
    "contamination in blocks": lambda s, d: decontamination.contamination(d, benchmark(s), block_bytes=20),
    "quality": lambda s, d: host_quality.judge(d),
    "pseudonyms": lambda s, d: pseudonyms.pseudonymize(d, "key"),
    "credentials": lambda s, d: credentials.credentials(d),
    "likelihood": lambda s, d: masked_lm.pseudo_likelihood(d, rounds=1),
    "language": lambda s, d: language.identify(d, language.learn(d)),
    "near duplicates": lambda s, d: near_duplicates.near_duplicates(d),
    "toxicity": lambda s, d: toxicity.score(
        d, s.createDataFrame([(4, 1), (5, 0), (4, None)], "doc_id bigint, toxic int"), "true"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document_and_none_for_none(spark, docs, name):
    out = OPERATORS[name](spark, docs)
    assert len({c.lower() for c in out.columns}) == len(out.columns)
    assert out.count() == 9
    assert OPERATORS[name](spark, docs.limit(0)).count() == 0


def test_blocks_of_the_benchmark_give_what_one_gives(spark, docs):
    names = ["n_words", "n_hit", "items", "hits"]
    one, many = (sorted(map(str, decontamination.contamination(docs, benchmark(spark), **o).select(names).collect()))
                 for o in ({}, {"block_bytes": 20}))
    assert one == many


def test_every_document_is_packed(spark, docs):
    pieces = packing.pack(docs, length=64).collect()
    assert sum(p.start == 0 for p in pieces) == 9
    assert packing.pack(docs.limit(0)).count() == 0


def test_numerals_are_no_letters():
    assert not language.features("² ½ ① 7 _").any() and language.features("② b").any()


def test_toxicity_keeps_columns_named_like_its_own(spark):
    names = ["raw_margin", "Rounded_Margin", "calibrated", "__raw", "__margin", "__score"]
    rows = [(i, "you fool" if i % 2 else "a fine day", *names) for i in range(40)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    found = toxicity.score(docs, labels, "true")
    assert set(names) < set(found.columns) and len(found.columns) == 9 + ("text" in found.columns)
    assert [found.first()[n] for n in names] == names
