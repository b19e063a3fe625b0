"""Text operators against plain versions of what they compute.  All texts are made up."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from wharf.llm import archives, components, credentials, decontamination, host_quality, masked_lm, near_duplicates, packing
from wharf.llm.pseudonyms import Permutation, Pseudonymizer, luhn_digit


def test_suffix_search_finds_what_comparing_all_windows_finds():
    rng = random.Random(1)
    words = "a b c".split()
    items = [(str(i), " ".join(rng.choices(words, k=rng.randint(0, 9))).encode()) for i in range(12)]
    texts = [" ".join(rng.choices([*words, "z"], k=60)).encode() for _ in range(40)]
    found = decontamination.find_items(texts, decontamination.Items(items, 5))
    for text, got in zip(texts, found):
        own, hit, ids = text.split(), set(), set()
        for item_id, item in items:
            item = item.split()
            size = min(5, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids.add(item_id)
        assert (got["n_hit"], got["items"]) == (len(hit), sorted(ids))


def test_repeated_words_count_once():
    assert host_quality.repeated_words(b"a b c d e a b c d e f".split()) == 10
    assert host_quality.repeated_words(b"a a a a a a a".split()) == 7
    assert host_quality.repeated_words(b"a b c d e f".split()) == 0


def test_long_texts_count_repeated_words_alike():
    rng = random.Random(6)
    for size in (5, 6, 40, 400):
        words = [rng.choice((b"a", b"b", b"c")) for _ in range(size)]
        assert host_quality._repeated_words_of_long_text(words, 5) == host_quality.repeated_words(words)


def test_tokens_are_those_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    rng = random.Random(7)
    odd = ["it's", "DON'T'RE", "'s", "a.b,c!?", "3,14", "x²", "Größe", "naïve.", "<|endoftext|>", "a<|b", "漢字", "e\u0301",
           "\x1f", "--", "#tag", "İ", "''ll", "O'Reilly's", "\x7f", "tab\tend", "ß,"]
    texts = [" ".join(rng.choice([rng.choice(odd), "".join(rng.choices("abEF'.1é", k=6))]) for _ in range(50)) for _ in range(300)]
    cache = packing.WordCache(path, size=500)
    whole = cache.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    for at in range(0, 300, 50):
        found = cache.encode([t.encode() for t in texts[at:at + 50]])
        assert [np.frombuffer(f, "<u4").tolist() for f in found] == [e.ids for e in whole[at:at + 50]]


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(30))
    rows = [(None, long), (None, long), (3, long), (3, long), (3, long + " x"), (5, "other words of a text alone"),
            (None, "a text without id that occurs twice"), (None, "a text without id that occurs twice"), (7, None), (7, "")]
    docs = spark.createDataFrame([(*r, "v") for r in rows], "doc_id long, text string, version string")
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), len(r.text or "")) for r in kept.collect()) in (
        [("3", n), ("5", 27), ("7", 0), ("7", 0), ("None", 35)] for n in (len(long), len(long) + 2))


def test_host_verdict_spares_clean_documents(spark):
    clean = " ".join(f"w{i}" for i in range(40))
    rows = [(i, "bad", "x") for i in range(50)] + [(50, "bad", clean), (51, "bad", clean + " ###" * 3 + " $%&" * 20)]
    rows += [(i, "good", clean) for i in range(100, 150)]
    kept = {r.doc_id for r in host_quality.keep_good(spark.createDataFrame(rows, "doc_id int, source string, text string")).collect()}
    assert kept == {50, *range(100, 150)}


def test_hosts_set_how_much_evidence_their_documents_need(spark):
    def text(symbols):
        return " ".join(f"w{i}" + "#" * (i < symbols) for i in range(40))

    rows = [(h, text(0)) for h in ("clean", "mixed") for _ in range(900)] + [("mixed", "x")] * 300
    rows += [(h, text(n)) for h in ("clean", "mixed") for n in (3, 12)] + [(h, text(0) + "#" * 120) for h in ("clean", "mixed")]
    judged = host_quality.judge(spark.createDataFrame(rows, "source string, text string")).where("n_words = 40 and n_symbols > 0")
    kept = {(r.source, r.n_symbols) for r in judged.where("kept").collect()}
    assert judged.count() == 6 and kept == {("clean", 3), ("clean", 12), ("mixed", 3)}


def test_labelled_documents_are_told_apart(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet") for t in ("documents", "labels"))
    judged = host_quality.judge(docs).where("not base_failed").join(labels, "doc_id")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] == 1 and share[0] < 0.1


def test_best_fit_fills_sequences_without_overlap():
    lengths = np.random.default_rng(1).integers(1, 101, 3000)
    sequence, offset, used = packing.best_fit_decreasing(lengths, 100)
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 100 and lengths.sum() / (100 * used) > 0.99
    for s in range(used):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == (np.cumsum(lengths[own]) - lengths[own]).tolist()


def test_permutations_move_every_value():
    for size in (2, 3, 10, 97):
        moved = [Permutation(b"key")("kind", size, i) for i in range(size)]
        assert sorted(moved) == list(range(size)) and all(a != b for a, b in enumerate(moved))


def test_pseudonyms_keep_formats_and_links():
    replace = Pseudonymizer(b"key")
    text, spans = replace("4111 1111 1111 1111 on 2024-02-29, 10.0.0.1, 4111 1111 1111 1112")
    card = text[:19].replace(" ", "")
    assert [s["kind"] for s in spans] == ["card", "day", "ip"] and text.endswith("4111 1111 1111 1112")
    assert luhn_digit(card[:-1]) == card[-1] and text[:19] != "4111 1111 1111 1111"
    assert replace("see 4111 1111 1111 1111")[0] == "see " + text[:19]


@pytest.mark.parametrize("values", [
    ["+1 (826) 555-4081", "190.137.223.204"],
    ["+49 30 123456", "12.50.10.11"],
    ["+44 (0)20 7946 0958", "4111 1111 1111 1111"],
    ["+1", "190.137.223.204"],
    ["BE68 5390 0754 7034", "WAS"],
    ["BE68 5390 0754 7034", "DE89 3704 0044 0532 0130 00", "BE68 5390 0754 7034"],
    ["1234", "4111 1111 1111 1111", "2024-02-29", "+1 (826) 555-4081", "+33 1 23 45 67 89"],
])
def test_adjacent_values_get_the_pseudonyms_they_have_alone(values):
    """The numbers are made up or common examples of their formats."""
    replace = Pseudonymizer(b"key")
    alone = [replace(value)[0] for value in values]
    assert replace(" ".join(values))[0] == " ".join(alone)
    assert all(new != old for new, old in zip(alone, values) if len(old) > 4)
    assert replace("10.0.0.1-10.0.0.9")[0] == "-".join(replace(ip)[0] for ip in ("10.0.0.1", "10.0.0.9"))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, components.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


@pytest.mark.parametrize("percent", [80, 90])
def test_near_duplicates_equal_all_pairs(spark, percent, monkeypatch):
    rng = random.Random(percent)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 800)  # several blocks in a cluster
    base = [[str(rng.randint(0, 400)) for _ in range(rng.choice([4, 30, 60]))] for _ in range(12)]
    rows = []
    for i in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = str(rng.randint(0, 400))
        rows.append((i, " ".join(words)))
    sets = [{tuple(t.split()[i:i + 3]) for i in range(len(t.split()) - 2)} for _, t in rows]
    group = list(range(150))
    for i in range(150):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, percent).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_archives_are_equal_for_any_partitioning_and_read_back(spark, tmp_path):
    rows = [(i, f"http://a/{i}", "x" * 2000 if i % 3 else f"page {i}") for i in range(60)] + [(None, None, None)]
    pages, files = spark.createDataFrame(rows, "page_id long, url string, html string"), []
    for parts in (2, 5):
        folder = tmp_path / str(parts)
        archives.write_archives(pages.repartition(parts), str(folder), file_bytes=1500, shard_bytes=20_000)
        files.append({p.name: zlib.crc32(p.read_bytes()) for p in folder.glob("*.warc.gz")})
    assert files[0] == files[1] and len(files[0]) > 2
    got = {r.page_id: r for r in archives.read_archives(spark, str(folder)).collect()}
    assert len(got) == 61 and got[59].record_type == "response" and got[0].payload == b"page 0"
    assert (got[1].record_type, got[1].refers_to, got[1].payload_bytes) == ("revisit", 59, 2000)


def test_formats_are_learned_from_examples():
    rng = random.Random(1)
    automaton = credentials.Automaton(["".join(rng.choices("0123456789abcdef", k=32)) for _ in range(200)])
    fresh = ["".join(rng.choices("0123456789abcdef", k=32)) for _ in range(200)]
    assert sum(map(automaton.accepts, fresh)) > 180
    assert not any(map(automaton.accepts, ["1" * 32, "thequickbrownfox1", "A" * 32]))


def test_network_learns_from_both_sides():
    rng, counts = np.random.default_rng(1), defaultdict(list)
    text = rng.integers(0, 4, 40_000).astype(np.uint8)
    text[2::3] = (text[1::3][:len(text[2::3])] + 1) % 4  # every third word follows from the one before
    around, own = masked_lm.windows(text.tobytes())
    network = masked_lm.Network()
    counts["before"] = network.log_probability(around, own).mean()
    for _ in range(30):
        for i in range(0, len(own), 4096):
            network.train(around[i:i + 4096], own[i:i + 4096], 0.5)
    assert network.log_probability(around, own).mean() > counts["before"] + 3


def test_every_word_is_scored_with_its_own_count(spark, monkeypatch):
    """Words beyond those that every task holds, alike in all but their counts."""
    monkeypatch.setattr(masked_lm, "KNOWN_WORDS", 130)
    frequent = " ".join(f"w{i}" for i in range(130))
    rows = [(i, frequent) for i in range(20)] + [(100 + i, "often_x") for i in range(9)] + [(200, "twice_x"), (201, "twice_x"), (300, "once_x")]
    got = {r.doc_id: r.log_likelihood for r in masked_lm.pseudo_likelihood(
        spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert len(got) == len(rows)
    assert got[100] - got[300] == pytest.approx(np.log(9)) and got[200] - got[300] == pytest.approx(np.log(2))


def test_every_position_is_trained_on_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    class Counted(masked_lm.Network):
        def train(self, around, masked, rate):
            seen.add(len(masked))

    monkeypatch.setattr(masked_lm, "Network", Counted)
    rows = [(i, " ".join(["word"] * i)) for i in range(30)]
    masked_lm.pseudo_likelihood(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert seen.value == sum(range(30))
