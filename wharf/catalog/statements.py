"""Run a set of stored SQL statements, each filling its own table.

Table names inside a statement are parameters, written ``IDENTIFIER(:name)``.  Which statement
reads the result of another follows from Spark's own parse of the statements, so their order in
the list does not matter.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from wharf.catalog.sql import sql_transform

CONCURRENT_STATEMENTS = 4


@dataclass(frozen=True)
class Statement:
    """A named query, the table it fills and that table's description."""

    name: str
    query: str
    target: str
    description: str


class StatementSetError(RuntimeError):
    """Some statements of a set failed; ``failed`` has their errors and ``skipped`` what needed them."""

    def __init__(self, failed: dict[str, Exception], skipped: list[str]):
        super().__init__("statements failed: " + "; ".join(f"{name}: {error}" for name, error in failed.items())
                         + (f"; not run for want of their tables: {', '.join(skipped)}" if skipped else ""))
        self.failed, self.skipped = failed, skipped


def table_parameters(spark: SparkSession, query: str) -> set[str]:
    """The parameters that stand for tables which ``query`` reads, from Spark's parsed plan."""
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(query).toString()
    return set(re.findall(r"PlanWithUnresolvedIdentifier namedparameter\((\w+)\)", plan))


def run_statements(
    spark: SparkSession, statements: Sequence[Statement], tables: Mapping[str, str], database: str, data_root: str
) -> DataFrame:
    """Run every statement after those whose targets it reads; one row each: name, target, rows.

    A parameter that is the target of a statement means that statement's table in ``database``;
    ``tables`` gives the tables of all others.  Statements that do not need each other run at the
    same time.  If one fails, its old target stays, statements that read it are not run, the
    others are, and :class:`StatementSetError` names it at the end.  Statements that read each
    other's results in a circle raise ``graphlib.CycleError`` before anything runs.
    """
    by_target = {s.target: s for s in statements}
    if len(by_target) < len(statements) or len({s.name for s in statements}) < len(statements):
        raise ValueError("names and targets of statements must differ")
    reads = {s.name: table_parameters(spark, s.query) for s in statements}
    needs = {s.name: {by_target[p].name for p in reads[s.name] if p in by_target} for s in statements}
    names = dict(tables) | {target: f"{database}.{target}" for target in by_target}
    order = TopologicalSorter(needs)
    order.prepare()
    by_name = {s.name: s for s in statements}
    rows: dict[str, int] = {}
    failed: dict[str, Exception] = {}
    skipped: list[str] = []

    def run(name: str) -> None:
        s = by_name[name]
        if needs[name] & (failed.keys() | set(skipped)):
            skipped.append(name)
            return
        try:
            stored = sql_transform(spark, s.query, {p: names[p] for p in reads[name]}, names[s.target], s.description, data_root)
            rows[name] = stored.count()
        except Exception as error:  # raised again below, after all others have run
            failed[name] = error

    with ThreadPoolExecutor(CONCURRENT_STATEMENTS) as pool:
        while order.is_active():
            ready = order.get_ready()
            list(pool.map(run, ready))
            order.done(*ready)
    if failed:
        raise StatementSetError(failed, sorted(skipped))
    return spark.createDataFrame([(s.name, s.target, rows[s.name]) for s in statements], "name string, target string, rows bigint")
