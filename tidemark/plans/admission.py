"""Admit new rows to a set of related tables only where their declared rules allow.

Parquet enforces no keys, checks or foreign keys, so a batch of landed rows is judged before
it is added.  Tables are judged parents first: a refused parent refuses its children, and
theirs in turn, unless the parent's key is in the table already.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from graphlib import TopologicalSorter
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.rows import union_all
from tidemark.plans.store import settled
from tidemark.sources.landing import parse_kind
from tidemark.spec import ALL_TABLES, TableSpec

#: What names a landed row.
LINE = ("file_name", "line_no", "line")


@dataclass
class Admission:
    """Rows to add, by table name and with their lines, and the refused lines with their ``reason``."""

    admitted: dict[str, DataFrame]
    refused: DataFrame


def loaded_lines(judged: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES) -> dict[str, DataFrame]:
    """The lines that parse, as typed rows that keep their file, number and text, by table name."""
    return {s.name: parse_kind(judged, s).rows.where(F.col("reason").isNull()).drop("reason") for s in specs}


def parents_first(specs: Sequence[TableSpec]) -> list[TableSpec]:
    by_name = {s.name: s for s in specs}
    needs = {s.name: [fk.parent_table for fk in s.foreign_keys if fk.parent_table != s.name] for s in specs}
    return [by_name[name] for name in TopologicalSorter(needs).static_order() if name in by_name]


def admit(landed: Mapping[str, DataFrame], sources: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> Admission:
    """Judge each landed row by the first rule it breaks.

    1. ``duplicate_key``: its key is NULL, in the table already, or on another landed row; then
       all rows of that key are refused, equal ones too;
    2. ``check``: it breaks a CHECK rule (a rule that gives NULL holds);
    3. ``missing_parent``: a foreign key names a row that is neither in the parent table nor
       admitted.  NULL names none.

    Rows already in the tables are not judged.  ``landed`` holds the columns of each table and
    ``file_name``, ``line_no`` and ``line``.  Only keys of the tables are read, and only those
    that the landed rows name go on; each table's verdicts are written out, so that the next
    table does not judge its parents again.
    """
    admitted: dict[str, DataFrame] = {}
    refused = []
    for spec in parents_first(specs):
        rows, keys = landed[spec.name], list(spec.keys)
        counted = rows.groupBy(*keys).agg((F.count(F.lit(1)) > 1).alias("_taken"))
        present = sources[spec.name].select(*keys).join(counted.select(*keys), keys, "left_semi")
        taken = counted.where("_taken").select(*keys).unionByName(present).distinct().withColumn("_taken", F.lit(True))
        rows = rows.join(taken, keys, "left")
        no_key = reduce(or_, [F.col(k).isNull() for k in keys])

        orphan = F.lit(False)
        for i, fk in enumerate(spec.foreign_keys):
            named = rows.select(F.col(fk.column).alias("_parent")).where("_parent is not null").distinct()
            parents = sources[fk.parent_table].select(F.col(fk.parent_column).alias("_parent")).join(named, "_parent", "left_semi")
            if fk.parent_table in admitted:
                parents = parents.unionByName(admitted[fk.parent_table].select(F.col(fk.parent_column).alias("_parent")))
            missing = named.join(parents, "_parent", "left_anti").select(F.col("_parent").alias(fk.column), F.lit(True).alias(f"_missing{i}"))
            rows = rows.join(missing, fk.column, "left")
            orphan = orphan | F.col(f"_missing{i}").isNotNull()

        broken = reduce(or_, [~F.coalesce(F.expr(c.predicate), F.lit(True)) for c in spec.checks], F.lit(False))
        reason = (
            F.when(no_key | F.col("_taken").isNotNull(), "duplicate_key").when(broken, "check").when(orphan, "missing_parent")
        )
        judged = settled(rows.select(*LINE, *spec.columns, reason.alias("reason")), f"admission-{spec.name}")
        admitted[spec.name] = judged.where(F.col("reason").isNull()).drop("reason")
        refused.append(judged.where(F.col("reason").isNotNull()).select(*LINE, "reason"))
    return Admission(admitted, union_all(refused))
