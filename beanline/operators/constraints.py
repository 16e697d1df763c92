"""Key and null rules over a set of tables, reported as violation counts.

Parquet tables carry no constraints, so the rules a relational schema would
enforce on load are checked here before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIMARY_KEY = "primary_key"
NOT_NULL = "not_null"
UNIQUE = "unique"
FOREIGN_KEY = "foreign_key"


@dataclass(frozen=True)
class Rule:
    table: str
    kind: str
    columns: tuple[str, ...]
    parent: str | None = None
    parent_columns: tuple[str, ...] | None = None


# Marks a row that offers its key to the rules, as opposed to one that refers to it.
_OWNER = -1


def _entries(df: DataFrame, table: str, rules: Sequence[Rule], keys: Sequence[tuple[str, tuple[str, ...]]]) -> DataFrame:
    """What one table has to say about all rules: rows of key set, role (a rule, or the owner) and key."""

    def entry(key_set: int | None, role: int, columns: Sequence[str]) -> Column:
        key = F.array(*[F.col(c).cast("string") for c in columns])
        return F.struct(F.lit(key_set).cast("int").alias("key_set"), F.lit(role).alias("role"), key.alias("key"))

    def any_null(rule: Rule) -> Column:
        return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in rule.columns])

    said = [entry(i, _OWNER, columns) for i, (owner, columns) in enumerate(keys) if owner == table]
    for i, rule in enumerate(rules):
        if rule.table == table and rule.kind == FOREIGN_KEY:
            said.append(F.when(~any_null(rule), entry(keys.index((rule.parent, rule.parent_columns)), i, rule.columns)))
        elif rule.table == table and rule.kind == NOT_NULL:
            said.append(F.when(any_null(rule), entry(None, i, [])))
    return df.select(F.inline(F.array_compact(F.array(*said))))


def check_constraints(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``table_name, rule, columns, violations``.

    Every table is read once. The keys of all rules go through one shuffle, where those of parents
    meet those that refer to them; a key shared by many rows is counted before it.

    A primary key is violated by every row whose key is NULL or occurs more than once, a unique key only
    by repeated keys, and a foreign key by every row whose key no parent has.
    """
    unknown = [r.kind for r in rules if r.kind not in (PRIMARY_KEY, NOT_NULL, UNIQUE, FOREIGN_KEY)]
    if unknown:
        raise ValueError(f"unknown rule kind {unknown[0]!r}")
    keys = list(dict.fromkeys(
        (r.parent, r.parent_columns) if r.kind == FOREIGN_KEY else (r.table, r.columns) for r in rules if r.kind != NOT_NULL
    ))
    names = dict.fromkeys([*(r.table for r in rules), *(owner for owner, _ in keys)])
    entries = reduce(DataFrame.unionByName, [_entries(tables[t], t, rules, keys) for t in names])
    referring = [i for i, r in enumerate(rules) if r.kind in (FOREIGN_KEY, NOT_NULL)]
    counts = entries.groupBy("key_set", "key").agg(
        F.count_if(F.col("role") == _OWNER).alias("owners"), *[F.count_if(F.col("role") == i).alias(f"n{i}") for i in referring]
    )
    null_key = F.exists("key", lambda part: part.isNull())

    def violations(i: int, rule: Rule) -> Column:
        if rule.kind == NOT_NULL:
            return F.sum(f"n{i}")
        if rule.kind == FOREIGN_KEY:
            return F.sum(F.when(F.col("owners") == 0, F.col(f"n{i}")))
        repeated = F.col("owners") > 1
        bad = null_key | repeated if rule.kind == PRIMARY_KEY else ~null_key & repeated
        return F.sum(F.when((F.col("key_set") == keys.index((rule.table, rule.columns))) & bad, F.col("owners")))

    totals = counts.agg(*[F.coalesce(violations(i, r), F.lit(0)).cast("bigint").alias(f"v{i}") for i, r in enumerate(rules)])
    rows = [
        F.struct(
            F.lit(r.table).alias("table_name"), F.lit(r.kind).alias("rule"), F.lit(",".join(r.columns)).alias("columns"),
            F.col(f"v{i}").alias("violations"),
        )
        for i, r in enumerate(rules)
    ]
    return totals.select(F.inline(F.array(*rows)))
