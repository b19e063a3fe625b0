"""Collocations against counting all phrases in plain Python.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from wharf.llm import collocations as module
from wharf.llm.collocations import collocations


def plain(rows, min_count, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in held.items():
            if len(p) == 2 and any(100 * b >= covered * a for q, b in held.items() if len(q) == 3 and p in (q[:2], q[1:])):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_phrases_are_those_of_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARE_BYTES", 2_000)  # many automata to unite
    rng = random.Random(2)
    words = [*"abcdef", "É", "Of", "the", "\x1f"]
    rows = []
    for _ in range(400):
        parts = [rng.choice(words) if rng.random() < 0.7 else "new  York CITY" for _ in range(rng.randint(0, 40))]
        rows.append((rng.choice(["en", "en", "en", "de", None]), "".join(p + rng.choice([" ", " ", "\t", ". ", "\n"]) for p in parts)))
    rows += [("en", None), ("xx", ""), ("xx", "..."), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(7)
    found = collocations(docs, min_count=4, covered_percent=50, top=60)
    assert dict(found.dtypes) == {"lang": "string", "phrase": "string", **dict.fromkeys(("rank", "a", "l", "r", "n", "score"), "bigint")}
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, 4, 50, 60)
    assert collocations(docs.limit(0)).collect() == []


def test_places_among_bounds():
    rng = random.Random(4)
    paths = [tuple(rng.choices(range(4), k=3)) for _ in range(500)]
    bounds = sorted({tuple(rng.choices(range(4), k=3)) for _ in range(12)})
    found = module.places([np.array(x) for x in zip(*paths)], np.array(bounds))
    assert found.tolist() == [sum(b <= p for b in bounds) for p in paths]


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_000_001, 3_000_000_000_002, 3_000_000_000_003
    row = spark.createDataFrame([(a, left, right)], "a long, b long, c long").select(module._score("a", "b", "c")).first()
    assert row[0] == 1_000_000 * a * a // (left * right)
    assert spark.range(1).select(F.lit(7).alias("a"), F.lit(7).alias("b"), F.lit(7).alias("c")).select(
        module._score("a", "b", "c")).first()[0] == 1_000_000
