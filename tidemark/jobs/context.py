"""What every job starts from: a data set folder and, for jobs that write, a fresh warehouse."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.metrics import max_lsn_value
from tidemark.plans.loads import Loader
from tidemark.plans.store import Warehouse
from tidemark.sources.tables import REPLICAS, TableSet
from tidemark.spec import ALL_TABLES


@dataclass
class JobContext:
    spark: SparkSession
    tables: TableSet
    warehouse: Warehouse | None = None
    loader: Loader | None = None

    @classmethod
    def reading(cls, spark: SparkSession, folder: str) -> JobContext:
        """A job that only reads the data set."""
        return cls(spark, TableSet(spark, folder))

    @classmethod
    def writing(
        cls,
        spark: SparkSession,
        folder: str,
        job: str,
        now: dt.datetime | None = None,
        pipeline: str | None = None,
        targets: Mapping[str, str] | None = None,
    ) -> JobContext:
        """A job with its own warehouse, whose checkpoint table starts as the data set's.

        Tables with a replica start from it as their current target; the replicas are
        only read, never rewritten.  ``targets`` names the current targets of further tables.
        """
        tables = TableSet(spark, folder)
        warehouse = Warehouse.for_job(spark, job)
        paths = {s.name: tables.replica_path(s) for s in ALL_TABLES if s.name in REPLICAS} | dict(targets or {})
        warehouse.control.bootstrap(tables.control(), paths, persist=False)
        loader = Loader(warehouse, pipeline=pipeline or job)
        if now is not None:
            loader.now = now
        return cls(spark, tables, warehouse, loader)

    def log_end(self) -> bytes | None:
        """The greatest position over every change log: the run's shared upper bound."""
        return max_lsn_value(self.tables.change_logs())

    def stored_position(self, table: str) -> str | None:
        rows = self.tables.control().where(F.col("TableName") == F.lit(table)).select("LastProcessedLSN").collect()
        if not rows:
            raise KeyError(f"no checkpoint row for table {table!r}")
        return rows[0][0]

    def stored_watermark(self, table: str) -> dt.datetime | None:
        rows = self.tables.control().where(F.col("TableName") == F.lit(table)).select("LastWatermark").collect()
        if not rows:
            raise KeyError(f"no checkpoint row for table {table!r}")
        return rows[0][0]

    def target(self, table_spec) -> DataFrame:
        return self.warehouse.control.target(table_spec)
