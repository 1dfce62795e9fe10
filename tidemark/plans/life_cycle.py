"""A replicated table's whole life in one warehouse: full copy, seeded checkpoints, then both incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.rows import union_all
from tidemark.operators.merge import KeyViolation
from tidemark.operators.reconcile import reconcile_counts
from tidemark.plans.loads import Loader
from tidemark.spec import TableSpec


def run_life_cycle(
    loader: Loader, spec: TableSpec, copied: DataFrame, position: str, extract: DataFrame, log: DataFrame, log_end: bytes
) -> DataFrame:
    """Load ``spec`` from nothing and keep it in step, comparing the target with ``extract`` after each stage.

    ``copied`` is the source as it stood at the log position ``position``; ``extract`` is the
    source now.  Each stage goes on from the target and the checkpoints that the stage before
    it left.  Returns ``TableName``, ``stage``, ``label`` and ``keys``.
    """

    def compared(stage: str) -> DataFrame:
        counts = reconcile_counts(extract, loader.control.target(spec), spec.keys)
        return counts.select(F.lit(spec.name).alias("TableName"), F.lit(stage).alias("stage"), "label", "keys")

    (copy,) = loader.full_load({spec.name: copied}, [spec], f"{loader.warehouse.root}/full")
    if copy["TargetPath"] is None:
        raise KeyViolation(f"{spec.name} has NULL or repeated keys")
    loader.adopt(spec, copy["TargetPath"], position)
    stages = [compared("full_load")]
    loader.incremental_load(spec, extract)
    stages.append(compared("watermark_load"))
    loader.cdc_load(spec, log, log_end)
    stages.append(compared("cdc_load"))
    return union_all(stages)
