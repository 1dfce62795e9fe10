"""The change-capture load as a restartable Structured Streaming job.

Change files are read with ``readStream``.  Spark's streaming state holds each key's newest
change, deletes included, so a change counts only if it is later in log order than all that
its key has had.  The result therefore does not depend on how rows are split into batches,
on their arrival order, on copies, or on a batch being replayed after a restart.

Each batch stages the keys whose newest change arrived with it as a converging delta of the
target (see :mod:`tidemark.plans.deltas`) and commits it with the new position as one
checkpoint snapshot.  Spark's own checkpoint records which files were consumed.  The state
grows with the number of keys that change; for large tables, set RocksDB as Spark's state
store provider.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lsn import lsn_lit, lsn_text
from tidemark.functions.stamps import utc_now
from tidemark.operators.changes import OP_DELETE, OP_INSERT, OP_UPDATE_AFTER
from tidemark.operators.staging import to_staging
from tidemark.plans.deltas import CONVERGE
from tidemark.plans.loads import LoadResult, NullPosition, metrics_row, publish
from tidemark.plans.store import Warehouse
from tidemark.spec import TAG, TableSpec


def newest_changes(stream: DataFrame, spec: TableSpec) -> DataFrame:
    """Each key's newest change over everything the stream has brought: ``last`` and ``now``.

    ``last.arrived`` is the batch that first brought that change, ``now`` the latest one that
    brought any change of the key; both are batch times.  Images before an update and unknown
    codes do not count.
    """
    rows = stream.where(F.col("op").isin(OP_DELETE, OP_INSERT, OP_UPDATE_AFTER)).withColumn("arrived", F.current_timestamp())
    # Of copies, the first to arrive counts.
    order = F.struct("lsn", "seq", "op", (-F.unix_micros("arrived")).alias("earliest"))
    last = F.struct("lsn", "op", "arrived", *spec.payload_columns)
    return rows.groupBy(*spec.keys).agg(F.max_by(last, order).alias("last"), F.max("arrived").alias("now"))


@dataclass
class CdcStream:
    """Keeps ``spec``'s target in step with change files arriving under ``source``.

    The stream starts after the table's stored position in ``warehouse``'s checkpoint
    table and records the greatest applied position after every batch.  Each batch, and a
    failure, leaves a row in the warehouse's metrics; ``rows_read`` counts the log rows after
    the starting position, copies and images before an update included.
    """

    spark: SparkSession
    warehouse: Warehouse
    spec: TableSpec
    source: str
    checkpoint_location: str
    max_files_per_trigger: int | None = None
    now: Callable[[], dt.datetime] = utc_now
    #: Batches kept as deltas on the target before one is compacted into a new base.
    max_deltas: int = 8
    pipeline: str = "cdc_stream"
    #: Gets each staged batch once the target has taken it in, and again if the batch is repeated after a stop.
    after_batch: Callable[[DataFrame], None] | None = None

    def __post_init__(self) -> None:
        self._query = None
        self._ended: dict[int, tuple[LoadResult, int]] = {}

    def _origin(self) -> str:
        """The position the stream started after, fixed at its first start.

        Later changes are judged per key, so a change arriving late but still after the
        origin is applied if it is the key's latest; only changes at or before the
        origin, already in the starting target, are ignored.  The origin is committed in
        the checkpoint row with the first batch; until then it is the stored position,
        which only a batch moves.
        """
        row = self.warehouse.control.row(self.spec.name)
        origin = row["StateOrigin"] or row["LastProcessedLSN"]
        if origin is None:
            raise NullPosition(f"{self.spec.name} has no stored log position to stream from")
        return origin

    def _process(self, batch: DataFrame, batch_id: int, origin: str) -> None:
        started = time.monotonic()
        spec, control = self.spec, self.warehouse.control
        fresh = batch.where("last.arrived = now").select(*spec.keys, "last.*")
        tagged = fresh.withColumn(TAG, F.when(F.col("op") == OP_DELETE, "D").otherwise("U"))
        staged = self.warehouse.stage(to_staging(tagged, spec, keep=["lsn"]), spec.name, F.max(lsn_text("lsn")).alias("greatest"))
        result = LoadResult(spec.name, "applied", rows_staged=staged.rows)
        if staged.rows:
            # Positions as text have a fixed width, so their order is that of the log.
            result.position = max(staged.seen["greatest"], control.row(spec.name)["LastProcessedLSN"] or "")
            published = publish(self.warehouse, spec, staged, CONVERGE, self.max_deltas)
            result.run = control.update(spec.name, self.now(), lsn=result.position, state_origin=origin, **published)
            if self.after_batch:
                self.after_batch(staged.frame)
        self._record_ended()
        self._ended[batch_id] = result, int((time.monotonic() - started) * 1000)

    def _record(self, result: LoadResult, duration_ms: int) -> None:
        self.warehouse.record_metrics([metrics_row(self.pipeline, result, self.now(), duration_ms)])

    def _record_ended(self) -> None:
        """Record the batches that have ended.  Spark tells what a batch read only after its end."""
        for progress in self._query.recentProgress if self._query else []:
            if progress["batchId"] in self._ended and "arrived" in progress["observedMetrics"]:
                result, duration_ms = self._ended.pop(progress["batchId"])
                result.rows_read = int(progress["observedMetrics"]["arrived"]["rows"])
                self._record(result, duration_ms)

    def run(self, available_now: bool = True, timeout: float | None = None):
        """Start the stream; with ``available_now`` process what has arrived and stop."""
        started = time.monotonic()
        try:
            origin = self._origin()
            reader = self.spark.readStream.schema(self.spec.changelog_schema)
            if self.max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
            arriving = reader.parquet(self.source).where(F.col("lsn") > lsn_lit(origin))
            counted = arriving.observe("arrived", F.count(F.lit(1)).alias("rows"))
            writer = (
                newest_changes(counted, self.spec)
                .writeStream.outputMode("update")
                .foreachBatch(lambda batch, batch_id: self._process(batch, batch_id, origin))
                .option("checkpointLocation", self.checkpoint_location)
            )
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
            self._query = writer.start()
            if available_now:
                self._query.awaitTermination(timeout)
        except Exception as exc:
            self._record_ended()
            error = f"{type(exc).__name__}: {exc}"[:2000]
            self._record(LoadResult(self.spec.name, "failed", error=error), int((time.monotonic() - started) * 1000))
            raise
        self._record_ended()
        return self._query
