"""Spelling variants against comparing all pairs of words.  All words are made up."""

import random

from wharf.llm.spelling import count_words, spelling_variants, word_occurrences


def edits(word, letters):
    """Every text one edit away."""
    cut = {word[:i] + word[i + 1:] for i in range(len(word))}
    put = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    swapped = {word[:i] + c + word[i + 1:] for i in range(len(word)) for c in letters}
    return (cut | put | swapped) - {word}


def plain_variants(counts):
    letters = set("".join(counts))
    out = {}
    for word, n in counts.items():
        near = [w for w in edits(word, letters) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        out[word] = (form, n, len(near), counts[form] if form else None)
    rows = set()
    for word, (form, *rest) in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        rows.add((word, form, root, *rest))
    return rows


def test_variants_are_those_of_comparing_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("aabé", k=rng.randint(1, 6))) for _ in range(600)}
    counts = {w: rng.choice([1, 2, 3, 7, 7, 20, 55, 200]) for w in words}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n int"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == plain_variants(counts)
    assert found.count() == len(counts)


def test_words_of_odd_texts(spark):
    rows = [(1, "Größe GRÖSSE größe, größe-x", "extra"), (2, None, None), (None, "", ""), (3, "größe " * 3, "a"),
            (3, "größe " * 3, "a")]
    docs = spark.createDataFrame(rows, "doc_id int, Text string, word string")
    counts = {r.word: r.n for r in count_words(word_occurrences(docs)).collect()}
    assert counts == {"größe": 9}
    assert spelling_variants(count_words(word_occurrences(docs.limit(0)))).collect() == []


def test_chains_end_at_the_most_frequent_form(spark):
    chain = [("aaaaa", 3), ("aaaab", 6), ("aaabb", 12), ("aabbb", 24), ("abbbb", 48), ("bbbbb", 96)]
    found = spelling_variants(spark.createDataFrame([*chain, (None, 5), ("", 5)], "word string, n long"))
    assert {r.word: r.root for r in found.collect()} == {w: "bbbbb" for w, _ in chain}
