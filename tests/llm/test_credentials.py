"""Credentials by pattern and by learned format.  All credentials and texts are made up for the test."""

import random
import re
import string

import pytest

from wharf.llm import credentials

WORDS = ("the report of their committee describes seventeen buildings near Rotterdam, international markets and "
         "e-mail from 2019-04-12 about well-known documentation. Somewhere www.example.com/pages/index.html shows it").split()
LOWER = string.ascii_lowercase + string.digits


def dotted(rng):
    return ".".join("".join(rng.choices(string.ascii_letters + string.digits, k=10)) for _ in range(3))


FORMATS = {
    "short": lambda rng: "".join(rng.choices(LOWER, k=12)),
    "without digits": lambda rng: "".join(rng.choices(string.ascii_letters, k=20)),
    "dotted": dotted,
}


@pytest.mark.parametrize("examples", [5, 19, 200])
@pytest.mark.parametrize("name", FORMATS)
def test_bare_tokens_of_learned_formats_are_found(spark, name, examples):
    rng = random.Random(3)

    def words():
        return " ".join(rng.choices(WORDS, k=60))

    bare = [FORMATS[name](rng) for _ in range(9)]
    texts = [f"{words()} password={FORMATS[name](rng)} {words()}" for _ in range(examples)]
    texts += [words() for _ in range(200)] + [f"{words()} ({token}). {words()}" for token in bare]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = credentials.credentials(docs).collect()
    found = {texts[r.doc_id][s.start:s.end] for r in rows for s in r.spans if s.kind == "like_assign"}
    assert found <= set(bare) and len(found) >= 8  # one in fifty lies outside the typical range
    assert sum(r.n_assign for r in rows) == examples


def test_patterns_find_what_plain_searches_find():
    rng = random.Random(4)
    parts = ["PassWord", "api_key", "APIKEY", "secret", '"', "'", " ", ": ", "=", "hunter22.", "abc", "AKIA", "AKIA" + "Z9" * 9,
             "0f" * 12, "0f" * 11, "İ", "é", "\n", "token"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=12))
        plain = [(m.start(), 0, m.end()) for m in re.finditer(
            r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
            r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[1]) > 5]
        plain += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() > 19]
        plain += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() > 23]
        assert [f[:3] for f in credentials.find_base(text)] == sorted(plain)


def test_long_texts_are_read_in_parts(monkeypatch):
    text = " ".join(WORDS * 20)
    monkeypatch.setattr(credentials, "PART", 50)
    parts = list(credentials._parts(text))
    assert len(parts) > 20 and "".join(p for _, p in parts) == text
    assert all(text.startswith(part, at) for at, part in parts)
