"""Targets as a base table plus an ordered list of staged batches (merge on read).

A load already writes its staged batch — at most one tagged row per key — to a folder
of its own.  Instead of rewriting the whole target for every batch, the batch folder
is appended to the target's delta list and committed with the checkpoint, so a load
costs in proportion to its changes.  Reading the target replays the deltas over the
base:

- each touched key's delta rows are folded in order, with the rule of the load that wrote
  each (``upsert`` sets the row, ``strict`` applies I only to an absent key and U or D only
  to a present one, ``converge`` sets the row for I or U and removes it for D), once for a
  key that the base holds and once for a key that it lacks;
- the base is read once and joined with the first outcome; the second one adds rows whose
  keys the base lacks, for which only its key columns are read.

A key appears at most once per delta, so a fold handles at most one entry per delta,
however hot the key.  After a set number of deltas the loads
compact: the replayed target is written as the new base and the list is emptied.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.spec import TAG

UPSERT = "upsert"
STRICT = "strict"
CONVERGE = "converge"

DELTA_TYPE = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("mode", T.StringType(), True),
        T.StructField("rows", T.LongType(), True),
    ]
)


@dataclass(frozen=True)
class Delta:
    """One staged batch applied on read: its folder, the merge rule and its row count."""

    path: str
    mode: str
    rows: int

    def as_row(self) -> Row:
        return Row(path=self.path, mode=self.mode, rows=self.rows)


def _fold_step(acc: Column, e: Column) -> Column:
    present = acc["present"]
    mode, tag = e["mode"], e["tag"]
    sets = (
        (mode == UPSERT)
        | ((mode == STRICT) & (((tag == "I") & ~present) | ((tag == "U") & present)))
        | ((mode == CONVERGE) & tag.isin("I", "U"))
    )
    removes = ((mode == STRICT) & (tag == "D") & present) | ((mode == CONVERGE) & (tag == "D"))
    return F.struct(
        F.when(sets, F.lit(True)).when(removes, F.lit(False)).otherwise(present).alias("present"),
        F.when(sets | removes, F.lit(False)).otherwise(acc["as_it_was"]).alias("as_it_was"),
        F.when(sets, e["img"]).otherwise(acc["img"]).alias("img"),
    )


def replay(
    spark: SparkSession, base: DataFrame, deltas: Sequence[Delta], keys: Sequence[str], schema: T.StructType
) -> DataFrame:
    """The target that results from applying ``deltas`` in order to ``base``."""
    keys = list(keys)
    cols = [f.name for f in schema.fields]
    if not deltas:
        return base.select(*cols)
    payload = [c for c in cols if c not in keys]
    staged = T.StructType([*schema.fields, T.StructField(TAG, T.StringType(), True)])
    entries = None
    for seq, d in enumerate(deltas):
        image = F.struct(*[F.col(c) for c in payload])
        entry = F.struct(F.lit(seq).alias("seq"), F.lit(d.mode).alias("mode"), F.col(TAG).alias("tag"), image.alias("img"))
        part = spark.read.schema(staged).parquet(d.path).select(*keys, entry.alias("e"))
        entries = part if entries is None else entries.unionByName(part)

    def outcome(present: bool) -> Column:
        image_type = T.StructType([schema[c] for c in payload])
        start = F.struct(
            F.lit(present).alias("present"), F.lit(present).alias("as_it_was"), F.lit(None).cast(image_type).alias("img")
        )
        return F.aggregate("_entries", start, _fold_step)

    folded = (
        entries.groupBy(*keys)
        .agg(F.array_sort(F.collect_list("e")).alias("_entries"))
        .select(*keys, outcome(True).alias("_held"), outcome(False).alias("_new"))
    )
    same = F.col("_held").isNull() | F.col("_held.as_it_was")
    kept = (
        base.select(*cols)
        .join(folded.select(*keys, "_held"), keys, "left")
        .where(F.col("_held").isNull() | F.col("_held.present"))
        .select(*keys, *[F.when(same, F.col(c)).otherwise(F.col(f"_held.img.{c}")).alias(c) for c in payload])
    )
    added = (
        folded.where("_new.present")
        .join(base.select(*keys), keys, "left_anti")
        .select(*keys, *[F.col(f"_new.img.{c}").alias(c) for c in payload])
    )
    return kept.select(*cols).unionByName(added.select(*cols))


def deltas_from_row(value) -> list[Delta]:
    """Deltas as stored in a checkpoint row (NULL means none)."""
    return [Delta(r["path"], r["mode"], int(r["rows"])) for r in (value or [])]
