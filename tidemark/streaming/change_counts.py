"""Running counts of captured changes per table and operation, kept by a streaming query.

The change logs are read with ``readStream`` and unioned.  Copies of a change are
dropped by streaming de-duplication on ``(table, lsn, seq, op)``, whose state remembers
every change seen, so a copy arriving in a later batch or after a restart never counts
twice.  The counts are a streaming aggregate; each trigger writes the complete result
to a folder of its own, and the newest folder is the current answer.  On large logs use
the RocksDB state store provider, which keeps that state on disk.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.lsn import lsn_text

COUNTS_SCHEMA = "TableName string, op int, change_rows bigint, max_lsn binary"


@dataclass
class ChangeCounts:
    """Counts over change files arriving under each ``sources`` path, written under ``output``."""

    spark: SparkSession
    sources: Mapping[str, str]
    schemas: Mapping[str, T.StructType]
    output: str
    checkpoint_location: str
    max_files_per_trigger: int | None = None

    def _stream(self) -> DataFrame:
        parts = []
        for name, path in self.sources.items():
            reader = self.spark.readStream.schema(self.schemas[name])
            if self.max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
            parts.append(reader.parquet(path).select(F.lit(name).alias("TableName"), "lsn", "seq", "op"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _write(self, snapshot: DataFrame, batch_id: int) -> None:
        # A batch replayed after a restart writes a second, identical snapshot beside the first.
        name = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        snapshot.coalesce(1).write.parquet(f"{self.output}/snapshot={name}")

    def run(self, timeout: float | None = None):
        """Process every file that has arrived, then stop (``availableNow``)."""
        counts = (
            self._stream()
            .dropDuplicates(["TableName", "lsn", "seq", "op"])
            .groupBy("TableName", "op")
            .agg(F.count(F.lit(1)).alias("change_rows"), F.max("lsn").alias("max_lsn"))
        )
        # The changes seen so far are kept on disk: they grow with the logs.
        provider = "spark.sql.streaming.stateStore.providerClass"
        before = self.spark.conf.get(provider)
        self.spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        query = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(self._write)
            .option("checkpointLocation", self.checkpoint_location)
            .trigger(availableNow=True)
            .start()
        )
        self.spark.conf.set(provider, before)
        query.awaitTermination(timeout)
        return query

    def current(self) -> DataFrame:
        """The newest complete result, with positions as checkpoint text."""
        empty = self.spark.createDataFrame([], "TableName string, op int, change_rows bigint, max_lsn string")
        try:
            written = self.spark.read.schema(COUNTS_SCHEMA + ", snapshot string").parquet(self.output)
            files = written.inputFiles()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return empty
            raise
        names = [m.group(1) for m in (re.search(r"/snapshot=([^/]+)/", f) for f in files) if m]
        if not names:
            return empty
        newest = max(names)
        return written.where(F.col("snapshot") == newest).select(
            "TableName", "op", "change_rows", lsn_text("max_lsn").alias("max_lsn")
        )
