"""Removing repeated passages against comparing all windows.  All texts are made up."""

import random

import pytest

from wharf.llm.repeated_passages import least_of_each, run_hashes, without_repeated_passages
import numpy as np


def plain(docs, window):
    """The kept words of every row, and how many words it had."""
    first = {}
    for doc, text in docs:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            first[run] = min(first.get(run, 1 << 70), 1 << 69 if doc is None else doc)
    out = []
    for doc, text in docs:
        words, gone = (text or "").split(), set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < (1 << 69 if doc is None else doc):
                gone.update(range(i, i + window))
        out.append((doc, None if text is None else " ".join(w for i, w in enumerate(words) if i not in gone),
                    len(words), len(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("hot_pieces", [100_000, 3, 0])
def test_removed_words_are_those_of_comparing_all_windows(spark, hot_pieces):
    rng = random.Random(5)
    passage = [" ".join(rng.choices("abcdefgh", k=25)) for _ in range(3)]
    texts = []
    for _ in range(150):
        parts = [" ".join(rng.choices("abcdefgh", k=rng.randint(0, 30))) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(passage))
        texts.append(rng.choice(["  ", "\n", "\t"]).join(parts))
    texts += ["a " * 300, "a " * 200, "", None, "Ä b", texts[3], texts[3]]
    docs = [(i if i % 20 else None, t) for i, t in enumerate(texts)] + [(7, texts[8]), (7, texts[7])]
    rng.shuffle(docs)
    rows = [(d, t, "own", 1) for d, t in docs]
    table = spark.createDataFrame(rows, "doc_id int, text string, owner string, n_words int")
    found = without_repeated_passages(table, window=12, key_words=4, hot_pieces=hot_pieces)
    assert found.columns == ["doc_id", "text", "owner", "n_words", "n_removed"]
    got = sorted(((r.doc_id, r.text, r.n_words, r.n_removed) for r in found.collect()), key=str)
    assert got == plain(docs, 12)
    assert without_repeated_passages(table.limit(0)).collect() == []


def test_runs_and_their_least_values():
    values = np.random.default_rng(1).integers(0, 5, 400).astype(np.uint64)
    for width in (1, 2, 3, 8, 13, 50):
        runs = [tuple(values[i:i + width]) for i in range(len(values) - width + 1)]
        hashes = run_hashes(values * np.uint64(0x1234567891234567), width).tolist()
        assert len(set(zip(runs, hashes))) == len(set(runs)) == len(set(hashes))
        assert least_of_each(values, width).tolist() == [min(r) for r in runs]
