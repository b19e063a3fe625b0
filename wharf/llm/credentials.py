"""Find credentials in texts by fixed patterns and by formats learned from what those find.

Values that a pattern marks as credentials (by the name they are assigned to, a known prefix
or a long hexadecimal run) are labelled examples of their format.  For each kind a
probabilistic automaton is inferred from them: a prefix tree of character classes whose states
are merged while their statistics agree (ALERGIA).  Every other token of at least six characters
is then scored: it is reported if it is as typical as the examples, and likelier to be written by
an automaton than as ordinary text, whose character triples are counted over the whole table.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.rows import SLICE, column, with_fields
from wharf.tables import read_table
from wharf.workspace import checkpoint_root

EXAMPLES = 400
LEAST_LENGTH = 6
PART = 1 << 20
TOLERANCE = 0.01  # significance at which two states count as different
TYPICAL = 0.01  # share of the examples that may be less, and more, likely than what is reported

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_BLANK = re.compile(r"\s")
_PADS = re.compile("=*")
_NAMES = ("passw", "secret", "token", "api")  # parts of the names in _ASSIGN

CLASSES = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ")
_CLASS = {c: (i, -math.log(len(k))) for i, k in enumerate(CLASSES) for c in k}
_SYMBOLS = len(CLASSES) + len("+/_.=-")

_ALPHABET = "".join(CLASSES) + "+/_.-="
_PADDING = len(_ALPHABET)  # code of "="
_SIZE = len(_ALPHABET) + 1  # code 0 stands for all other characters
_CODES, _WITHIN = np.zeros(256, np.int64), np.zeros(256)
for _i, _c in enumerate(_ALPHABET, 1):
    _CODES[ord(_c)], _WITHIN[ord(_c)] = _i, _CLASS.get(_c, (_c, 0.0))[1]

FIELDS = ["n_assign", "n_access", "n_hex", "base_spans", "spans"]
_RESULT = "n_assign bigint, n_access bigint, n_hex bigint, " + ", ".join(
    f"{name} array<struct<kind:string,start:bigint,end:bigint>>" for name in FIELDS[3:])
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_ARROW_RESULT = pa.struct([*((name, pa.int64()) for name in FIELDS[:3]), *((name, _SPANS) for name in FIELDS[3:])])


def find_base(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind, end and secret part of what the fixed patterns find, in order."""
    found, lower = [], text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_LENGTH]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found)


class Automaton:
    """A probabilistic automaton over character classes, inferred from examples."""

    def __init__(self, examples: list[str]):
        self.count, self.ends, self.next = [0], [0], [{}]
        for text in examples:
            state = 0
            self.count[0] += 1
            for symbol in (_CLASS.get(c, (c, 0.0))[0] for c in text):
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.count.append(0), self.ends.append(0), self.next.append({})
                state = self.next[state][symbol]
                self.count[state] += 1
            self.ends[state] += 1
        self.passed = [{s: self.count[t] for s, t in arcs.items()} for arcs in self.next]
        self._merge()
        scores = sorted(self.score(text) for text in examples)
        cut, n = int(TYPICAL * len(scores)), len(scores)
        # Few examples leave the range open; the automaton also fits them better than it fits others.
        self.low, self.high = scores[cut] - n ** -0.5, scores[-1 - cut] + 8 / n ** 2

    def _differ(self, a: int, b: int) -> bool:
        """Whether two states disagree on ends or symbols, here or further on (Hoeffding bound)."""
        open_ = [(a, b)]
        while open_:
            a, b = open_.pop()
            m, n = self.count[a], self.count[b]
            bound = math.sqrt(math.log(2 / TOLERANCE) / 2) * (m ** -0.5 + n ** -0.5)
            if abs(self.ends[a] / m - self.ends[b] / n) > bound:
                return True
            for symbol in {*self.passed[a], *self.passed[b]}:
                if abs(self.passed[a].get(symbol, 0) / m - self.passed[b].get(symbol, 0) / n) > bound:
                    return True
                if symbol in self.next[a] and symbol in self.next[b]:
                    open_.append((self.next[a][symbol], self.next[b][symbol]))
        return False

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to the automaton from ``a`` on."""
        open_ = [(a, b)]
        while open_:
            a, b = open_.pop()
            self.count[a] += self.count[b]
            self.ends[a] += self.ends[b]
            for symbol, target in self.next[b].items():
                self.passed[a][symbol] = self.passed[a].get(symbol, 0) + self.passed[b][symbol]
                if symbol in self.next[a]:
                    open_.append((self.next[a][symbol], target))
                else:
                    self.next[a][symbol] = target

    def _merge(self) -> None:
        """Merge each state of the tree, from the root outwards, with the first kept one like it."""
        kept = [0]
        while True:
            border = [(-self.count[t], s, symbol, t) for s in kept for symbol, t in self.next[s].items() if t not in kept]
            if not border:
                return
            _, source, symbol, state = min(border, key=lambda x: (x[0], x[3]))
            like = next((k for k in kept if not self._differ(k, state)), None)
            if like is None:
                kept.append(state)
            else:
                self.next[source][symbol] = like
                self._fold(like, state)

    def score(self, text: str) -> float:
        """Mean log-probability of each character of ``text`` and of its end.

        What no example shows at some point counts as seen once there, shared by all classes.
        """
        state, total = 0, 0.0
        for c in text:
            symbol, within = _CLASS.get(c, (c, 0.0))
            seen = self.passed[state].get(symbol)
            total += math.log((seen or 1 / _SYMBOLS) / (self.count[state] + 1)) + within
            state = self.next[state][symbol] if seen else state
        return (total + math.log((self.ends[state] or 1 / _SYMBOLS) / (self.count[state] + 1))) / (len(text) + 1)

    def accepts(self, text: str) -> bool:
        """Whether ``text`` is as likely as the examples, neither less nor more."""
        return self.low <= self.score(text) <= self.high


def _parts(text: str) -> Iterator[tuple[int, str]]:
    """A long text in parts of about PART characters that start at a blank, with their places."""
    at = 0
    while at < len(text):
        blank = _BLANK.search(text, at + PART)
        end = blank.start() if blank else len(text)
        yield at, text[at:end]
        at = end


def _triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """For each character and the end of ``text``: its byte, and the code of it and the two before it.

    What precedes a token does not count.
    """
    read = np.frombuffer(f"{text} ".encode("latin-1", "replace"), np.uint8)
    codes = _CODES[read]
    before = np.concatenate([[0], codes[:-1]])
    return read, (np.concatenate([[0], before[:-1]]) * (before > 0) * _SIZE + before) * _SIZE + codes


class OrdinaryText:
    """How likely characters follow each other in ordinary text, from counts of triples."""

    def __init__(self, counts: np.ndarray, weight: float = 4.0):
        counts = counts.reshape(_SIZE, _SIZE, _SIZE).astype(float)
        self.tokens = max(1.0, counts[0, 0, 1:].sum())
        single = counts.sum((0, 1)) + 1
        likely = single / single.sum()
        for seen in (counts.sum(0), counts):  # shorter contexts stand in for those seen rarely
            seen = np.maximum(seen - 1, 0)  # a token is no evidence that it is ordinary itself
            likely = (seen + weight * likely) / (seen.sum(-1, keepdims=True) + weight)
        self.logs = np.log(likely).ravel()


class Formats:
    """Automata for the kinds of credentials, and the ordinary text that they compete with."""

    def __init__(self, examples: dict[str, list[str]], found: dict[str, int], ordinary: OrdinaryText):
        self.automata = {kind: Automaton(values) for kind, values in examples.items()}
        self.shares = {kind: math.log(found[kind] / ordinary.tokens) for kind in examples}
        self.ordinary = ordinary

    def find(self, text: str) -> list[tuple[int, int, str]]:
        """Start, end and kind of each token that is likelier a credential than not."""
        if not self.automata:
            return []
        return [(at + start, at + end, kind) for at, part in _parts(text) for start, end, kind in self._find(part)]

    def _find(self, text: str) -> list[tuple[int, int, str]]:
        read, triples = _triples(text)
        inside = np.concatenate([[False], _CODES[read] % _PADDING > 0])  # "=" only pads a token
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        plain = np.concatenate([[0], np.cumsum(self.ordinary.logs[triples])])
        within = np.concatenate([[0], np.cumsum(_WITHIN[read])])
        # No automaton gives a token more than its characters have within their classes.
        most = within[end] - within[start] + max(self.shares.values())
        out = []
        for i in np.flatnonzero((end - start >= LEAST_LENGTH) & (most > plain[end + 1] - plain[start])).tolist():
            first, last = int(start[i]), int(end[i])
            if text[last:last + 1].isalnum() or text[max(0, first - 1):first].isalnum():
                continue  # part of a word with other letters
            # A full stop or hyphen at the end belongs to the sentence.
            value = text[first:last].rstrip(".-")
            if first + len(value) == last:
                value += _PADS.match(text, last)[0]
            last = first + len(value)
            if len(value) < LEAST_LENGTH:
                continue
            scores = {kind: self.shares[kind] + a.score(value) * (len(value) + 1)
                      for kind, a in self.automata.items() if a.accepts(value)}
            if scores and max(scores.values()) > plain[last + 1] - plain[first]:
                out.append((first, last, max(scores, key=scores.get)))
        return out


def _apart(found: list[tuple[int, int, str]], taken: list[tuple[int, int]]) -> Iterator[tuple[int, int, str]]:
    """Those of ``found`` that overlap none of ``taken``; both are in order of their start."""
    at, reached = 0, 0
    for start, end, kind in found:
        while at < len(taken) and taken[at][0] < end:
            reached = max(reached, taken[at][1])
            at += 1
        if reached <= start:
            yield start, end, kind


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled values by kind, and the triples of the other text of a task with their counts."""
    counts = np.zeros(_SIZE ** 3, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            kinds, values, rest = [], [], []
            for text in filter(None, batch.column(0).slice(at, SLICE).to_pylist()):
                end = 0
                for start, kind, stop, value in find_base(text):
                    kinds.append(KINDS[kind]), values.append(value.rstrip(".-") or value)
                    rest.append(text[end:start])
                    end = max(end, stop)
                rest.append(text[end:])
            for _, part in _parts(" ".join(rest)):
                counts += np.bincount(_triples(part)[1], minlength=len(counts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(values, pa.string()), pa.nulls(len(kinds), pa.int64()),
                 pa.array([1] * len(kinds), pa.int64())], ["kind", "value", "triple", "n"])
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(len(seen), pa.string()), pa.nulls(len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
        ["kind", "value", "triple", "n"])


def learn_formats(docs: DataFrame, text: str = "text") -> Formats:
    """Formats of the credentials that the fixed patterns find in ``docs``.

    All texts are counted.  At most EXAMPLES distinct values of each kind shape its automaton,
    those with the least hashes.
    """
    found = docs.select(column(text)).mapInArrow(_count, "kind string, value string, triple long, n long")
    found = found.groupBy("kind", "value", "triple").agg(F.sum("n").alias("n")).checkpoint()
    counts = np.zeros(_SIZE ** 3, np.int64)
    table = found.where("triple is not null").select("triple", "n").toArrow()  # at most _SIZE ** 3 rows
    counts[table["triple"].to_numpy()] = table["n"].to_numpy()
    totals = {r.kind: r.n for r in found.where("kind is not null").groupBy("kind").agg(F.sum("n").alias("n")).collect()}
    examples = {}
    for kind in filter(totals.get, KINDS):
        rows = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(EXAMPLES).collect()
        examples[kind] = [r.value for r in rows]
    return Formats(examples, totals, OrdinaryText(counts))


def credentials(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with the credentials that it holds.

    Added columns (they replace columns of the same names): ``n_assign``, ``n_access`` and
    ``n_hex``, how often each pattern matches; ``base_spans``, those matches in order of their
    start; ``spans``, with the tokens of learned formats (``like_assign`` and so on) as well.
    Positions count code points, the end exclusive.  NULL and empty texts hold none.  Formats
    are learned from the whole table; repeated values count as one example.
    """
    checkpoint_root(docs.sparkSession)
    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(docs, text))

    def judge(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            base = find_base(value or "")
            known = [{"kind": KINDS[k], "start": s, "end": e} for s, k, e, _ in base]
            learned = [{"kind": f"like_{kind}", "start": s, "end": e} for s, e, kind in _apart(
                formats.value.find(value or ""), [(s, e) for s, _, e, _ in base])]
            counts = {f"n_{kind}": sum(s["kind"] == kind for s in known) for kind in KINDS}
            out.append({**counts, "base_spans": known, "spans": sorted(known + learned, key=lambda s: s["start"])})
        return pa.array(out, _ARROW_RESULT)

    kept = with_fields(docs, F.arrow_udf(judge, _RESULT)(column(text)), FIELDS)
    return kept.select(*(column(c) for c in kept.columns if c.lower() != text.lower()))


def credential_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds credentials."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = credentials(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(joined("base_spans"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
