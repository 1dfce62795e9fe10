"""The three loads — full copy, watermark upsert and change-capture merge — and runs built on them.

Each incremental load follows the same order: read the table's checkpoint row, find
the window's upper bound (one aggregate; one value reaches the driver), stage the
window's rows in a folder of their own, merge them with the current target into a
new target folder, then commit the new position and target folder together as one
checkpoint snapshot (see :mod:`tidemark.plans.store`).  Only bounds, counts and
checkpoint rows pass through the driver.
"""

from __future__ import annotations

import datetime as dt
import functools
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lsn import format_lsn, parse_lsn
from tidemark.functions.stamps import utc_now
from tidemark.operators.changes import OP_UPDATE_BEFORE, distinct_changes, lsn_window, net_changes
from tidemark.operators.digests import corrections
from tidemark.operators.merge import (
    CONVERGE,
    DEFAULT_BROADCAST_ROWS,
    STRICT,
    KeyViolation,
    merge_outcomes,
    require_unique_keys,
    upsert_guard,
)
from tidemark.operators.staging import conform, project_columns, to_staging
from tidemark.operators.watermark import high_watermark_value, watermark_window
from tidemark.plans.deltas import UPSERT, Delta, replay
from tidemark.plans.store import Staged, UnknownTable, Warehouse
from tidemark.spec import TableSpec


class NullPosition(ValueError):
    """A change-capture load found no stored log position for its table."""


class PositionOutOfRange(ValueError):
    """The stored position lies outside what the log can serve."""


@dataclass
class LoadResult:
    """What one table's load did."""

    table: str
    outcome: str  # applied, skipped or failed
    position: str | None = None
    watermark: dt.datetime | None = None
    rows_read: int | None = 0
    rows_staged: int = 0
    #: Merge outcomes; None where they were not counted.
    inserted: int | None = None
    updated: int | None = None
    deleted: int | None = None
    retries: int = 0
    target_path: str | None = None
    run: int | None = None
    error: str | None = None


def metrics_row(pipeline: str, result: LoadResult, started: dt.datetime, duration_ms: int) -> dict[str, object]:
    """A load's result as a row of the metrics table."""
    return {
        "PipelineName": pipeline,
        "TableName": result.table,
        "RunNumber": result.run,
        "rows_read": result.rows_read,
        "rows_staged": result.rows_staged,
        "rows_inserted": result.inserted,
        "rows_updated": result.updated,
        "rows_deleted": result.deleted,
        "rows_written": 0 if result.outcome == "failed" else result.rows_staged,
        "retries": result.retries,
        "status": {"failed": "FAILED", "skipped": "SKIPPED"}.get(result.outcome, "SUCCESS"),
        "error": result.error,
        "started": started,
        "duration_ms": duration_ms,
    }


def _records_failure(load: Callable) -> Callable:
    """Try a load again as often as the loader allows, and make one that fails leave a metrics row with its error.

    A broken rule is no passing fault, so it fails at once.
    """

    @functools.wraps(load)
    def recorded(self: Loader, spec: TableSpec, *args: object, **kwargs: object) -> object:
        started = time.monotonic()
        self._tries[spec.name] = 0
        while True:
            try:
                return load(self, spec, *args, **kwargs)
            except Exception as exc:
                lasting = isinstance(exc, (KeyViolation, NullPosition, PositionOutOfRange, UnknownTable))
                if not lasting and self._tries[spec.name] < self.retries:
                    self._tries[spec.name] += 1
                    continue
                staged = getattr(exc, "staged_rows", 0)
                error = f"{type(exc).__name__}: {exc}"[:2000]
                self._record(LoadResult(spec.name, "failed", rows_read=staged, rows_staged=staged, error=error), started)
                raise

    return recorded


@dataclass
class Loader:
    """Runs loads against one warehouse with a fixed run time.

    ``now`` is the run time written to the checkpoint table (UTC wall time, fixed once
    per run); ``pipeline`` names the run in the metrics.
    """

    warehouse: Warehouse
    now: dt.datetime = field(default_factory=utc_now)
    pipeline: str = "tidemark"
    broadcast_max_rows: int = DEFAULT_BROADCAST_ROWS
    #: Record a row of metrics per load.
    metrics: bool = True
    #: Also count the changes read and the rows that merges insert, update and delete.  This reads the target's keys.
    outcomes: bool = False
    #: Staged batches a target may carry before a load compacts it into a new base
    #: (see :mod:`tidemark.plans.deltas`); 0 rewrites the target on every load.
    max_deltas: int = 8
    #: How often a load that fails is tried again.  It repeats the same window from the same state.
    retries: int = 0
    _tries: dict[str, int] = field(default_factory=dict, repr=False)
    #: Metrics that wait to be written together.
    _held: list[dict[str, object]] | None = field(default=None, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def control(self):
        return self.warehouse.control

    def _record(self, result: LoadResult, started: float) -> LoadResult:
        duration_ms = int((time.monotonic() - started) * 1000)
        result.retries = self._tries.get(result.table, 0)
        if self.metrics:
            row = metrics_row(self.pipeline, result, self.now, duration_ms)
            if self._held is None:
                self.warehouse.record_metrics([row])
            else:
                self._held.append(row)
        return result

    # -- watermark load -------------------------------------------------------------

    @_records_failure
    def incremental_load(self, spec: TableSpec, source: DataFrame, commit: bool = True) -> LoadResult:
        """Upsert rows stamped in ``(stored watermark, newest stamp]``, then advance the watermark only.

        A NULL stored watermark means no lower bound.  The staged batch must have no
        NULL or repeated key; otherwise the load fails before touching the target or
        the checkpoint.  Rows deleted at the source are never seen, and rows whose stamp
        was set back to the stored watermark or earlier are missed.
        """
        started = time.monotonic()
        keys = list(spec.keys)
        lo = self.control.row(spec.name)["LastWatermark"]
        hi = high_watermark_value(source, spec.modified_col)
        batch = to_staging(watermark_window(source, spec.modified_col, lo, hi), spec)
        staged = self.warehouse.stage(batch, spec.name)
        result = LoadResult(spec.name, "applied", watermark=hi, rows_read=staged.rows, rows_staged=staged.rows)
        if self.outcomes and staged.rows:
            guard = upsert_guard(self.control.target(spec), staged.frame, keys, staged.rows, self.broadcast_max_rows)
            if guard["bad"]:
                self._require_unique(staged, spec)
            result.inserted, result.updated, result.deleted = guard["inserted"], guard["updated"], 0
        else:
            self._require_unique(staged, spec)
        published = publish(self.warehouse, spec, staged, UPSERT, self.max_deltas)
        result.target_path = published.get("target_path")
        if commit:
            result.run = self.control.update(spec.name, self.now, watermark=hi, **published)
        return self._record(result, started)

    def _require_unique(self, staged: Staged, spec: TableSpec) -> None:
        try:
            require_unique_keys(staged.frame, spec.keys, f"staged {spec.name} batch")
        except KeyViolation as exc:
            exc.staged_rows = staged.rows
            raise

    def _count_outcomes(self, result: LoadResult, spec: TableSpec, staged: Staged, mode: str) -> None:
        if staged.rows == 0:
            result.inserted = result.updated = result.deleted = 0
            return
        counts = merge_outcomes(
            self.control.target(spec), staged.frame, spec.keys, mode, staged.rows, self.broadcast_max_rows
        )
        result.inserted, result.updated, result.deleted = counts["inserted"], counts["updated"], counts["deleted"]

    def compact(self, spec: TableSpec) -> str | None:
        """Write ``spec``'s target with its pending deltas applied as a new base and commit it.

        The checkpoints are unchanged.  Returns the new base folder, or None when there
        was nothing to fold in.
        """
        deltas = self.control.deltas(spec)
        if not deltas:
            return None
        row = self.control.row(spec.name)
        published = compacted(self.warehouse, spec, deltas)
        self.control.update(spec.name, row["LastRunTime"], status=row["LastRunStatus"], **published)
        return published["target_path"]

    # -- change-capture load --------------------------------------------------------------

    @_records_failure
    def cdc_load(
        self,
        spec: TableSpec,
        log: DataFrame | None,
        hi: bytes | None,
        mode: str = STRICT,
        keep_cancelled: bool | None = None,
        retention_floor: bytes | None = None,
        commit: bool = True,
        save_position: bool = True,
    ) -> LoadResult:
        """Apply the net changes in ``(stored position, hi]``, then advance the position only.

        ``hi`` is the run's shared upper bound (:func:`tidemark.operators.metrics.max_lsn_value`).
        A NULL stored position is an error, as is one below ``retention_floor``.  When
        the position already equals ``hi``, or the window nets to nothing, no data is
        written and only the checkpoint moves.  ``mode='converge'`` nets with cancelled
        keys kept by default, so every changed key ends as its last change says.
        ``commit=False`` writes the staged batch (and a new base when compacting) but
        leaves the checkpoint, and so the published target, as they were.
        ``save_position=False`` publishes the data but keeps the old position, which is what
        a system leaves behind that stops between the two.
        """
        started = time.monotonic()
        row = self.control.row(spec.name)
        stored = row["LastProcessedLSN"]
        if stored is None:
            raise NullPosition(f"{spec.name} has no stored log position")
        lo = parse_lsn(stored)
        if retention_floor is not None and lo < retention_floor:
            raise PositionOutOfRange(f"{spec.name} position {stored} is older than the log keeps")
        if hi is not None and lo > hi:
            raise PositionOutOfRange(f"{spec.name} position {stored} is beyond the log's end {format_lsn(hi)}")
        position = format_lsn(hi) if hi is not None else stored
        if hi is None or lo == hi or log is None:
            # Nothing to apply: at the end already, or no log for this table.
            result = LoadResult(spec.name, "skipped" if (hi is None or lo == hi) else "applied", position=position)
            if commit:
                result.run = self.control.update(spec.name, self.now, lsn=position)
            return self._record(result, started)

        return self._apply_window(spec, log, lo, hi, mode, keep_cancelled, commit, row, started, save_position)

    @_records_failure
    def replay_window(
        self,
        spec: TableSpec,
        log: DataFrame,
        lo: bytes | str | None,
        hi: bytes | str,
        mode: str = CONVERGE,
        commit: bool = True,
    ) -> LoadResult:
        """Re-apply the changes in ``(lo, hi]`` to the current target, then store ``hi``.

        For recovery after a run stopped between its merge and its checkpoint, or to
        repeat a window on purpose.  With the converging merge (the default) applying a
        window twice, or in consecutive parts, gives the same table.
        """
        started = time.monotonic()
        lo_b = parse_lsn(lo) if isinstance(lo, str) else lo
        hi_b = parse_lsn(hi) if isinstance(hi, str) else hi
        row = self.control.row(spec.name)
        return self._apply_window(spec, log, lo_b, hi_b, mode, None, commit, row, started)

    def _apply_window(
        self, spec, log, lo, hi, mode, keep_cancelled, commit, row, started, save_position=True
    ) -> LoadResult:
        keys = list(spec.keys)
        position = format_lsn(hi)
        if keep_cancelled is None:
            keep_cancelled = mode == CONVERGE
        net = project_columns(net_changes(log, keys, lo, hi, keep_cancelled=keep_cancelled), row["ColumnList"], spec)
        staged = self.warehouse.stage(to_staging(net, spec), spec.name)
        result = LoadResult(spec.name, "applied", position=position, rows_read=None, rows_staged=staged.rows)
        if self.outcomes:
            window = lsn_window(log, lo, hi).where(F.col("op") != OP_UPDATE_BEFORE)
            # Two independent counts: run them as concurrent Spark jobs.
            with ThreadPoolExecutor(max_workers=2) as pool:
                read = pool.submit(lambda: distinct_changes(window).count())
                pool.submit(self._count_outcomes, result, spec, staged, mode).result()
                result.rows_read = read.result()
        published = publish(self.warehouse, spec, staged, mode, self.max_deltas)
        result.target_path = published.get("target_path")
        if commit:
            # The whole log up to the new position is applied: a stream has nothing to add before it.
            covered = {"lsn": position, "state_origin": position if row["StateOrigin"] else None} if save_position else {}
            result.run = self.control.update(spec.name, self.now, **covered, **published)
        return self._record(result, started)

    def cdc_load_all(
        self,
        specs: Sequence[TableSpec],
        logs: Mapping[str, DataFrame],
        hi: bytes | None,
        mode: str = STRICT,
    ) -> list[LoadResult]:
        """One change-capture run over several tables sharing one upper bound.

        Tables run in order.  A table whose load fails, for whatever reason, is recorded as
        failed with its checkpoint unchanged, and the run goes on.
        """
        return [self._or_failed(spec, lambda s=spec: self.cdc_load(s, logs.get(s.name), hi, mode=mode)) for spec in specs]

    def incremental_load_all(self, specs: Sequence[TableSpec], sources: Mapping[str, DataFrame]) -> list[LoadResult]:
        """One watermark run over several tables; a failed table is recorded and the run goes on."""
        return [self._or_failed(spec, lambda s=spec: self.incremental_load(s, sources[s.name])) for spec in specs]

    def _or_failed(self, spec: TableSpec, load: Callable[[], LoadResult]) -> LoadResult:
        try:
            return load()
        except Exception as exc:  # the load has recorded it
            row = self.control.rows().get(spec.name)
            staged = getattr(exc, "staged_rows", 0)
            position = row["LastProcessedLSN"] if row else None
            return LoadResult(spec.name, "failed", position=position, rows_staged=staged, error=str(exc))

    @_records_failure
    def cdc_catch_up(self, spec: TableSpec, log: DataFrame, hi: bytes, mode: str = STRICT) -> list[LoadResult]:
        """Apply pending changes one calendar day of commits at a time.

        Stamps never go back as positions rise, so a commit day is a contiguous stretch
        of the log.  Every day's net changes come from one aggregate on (key, day) over
        the pending window, written once and split by day; then each day's part is
        applied with ``mode`` and committed with that day's greatest position before the
        next, so a stopped catch-up resumes after its last committed day and the log is
        read once however many days are pending.
        """
        started = time.monotonic()
        row = self.control.row(spec.name)
        if row["LastProcessedLSN"] is None:
            raise NullPosition(f"{spec.name} has no stored log position")
        lo = parse_lsn(row["LastProcessedLSN"])
        keys = list(spec.keys)
        window = lsn_window(log, lo, hi).withColumn("_day", F.to_date("commit_ts"))
        days = window.groupBy("_day").agg(F.max("lsn").alias("day_end")).orderBy("_day").collect()
        if not days:
            return [self.cdc_load(spec, log, hi, mode=mode)]
        keep_cancelled = mode == CONVERGE
        net = net_changes(window, keys + ["_day"], keep_cancelled=keep_cancelled)
        staged = to_staging(project_columns(net, row["ColumnList"], spec, keep=["_day"]), spec, keep=["_day"])
        path = self.warehouse.new_staging_path(f"{spec.name}_by_day")
        staged.write.partitionBy("_day").parquet(path)
        sizes = {
            r["_day"]: r["count"]
            for r in self.spark.read.parquet(path).groupBy("_day").count().collect()
        }
        results = []
        for d in days:
            part = Staged(None, int(sizes.get(d["_day"], 0)), f"{path}/_day={d['_day'].isoformat()}")
            # Other tables' logs may reach further than this one's last day: the last part ends at ``hi``.
            position = format_lsn(hi if d is days[-1] else bytes(d["day_end"]))
            published = publish(self.warehouse, spec, part, mode, self.max_deltas)
            result = LoadResult(spec.name, "applied", position=position, rows_read=None, rows_staged=part.rows)
            result.target_path = published.get("target_path")
            origin = position if row["StateOrigin"] else None
            result.run = self.control.update(spec.name, self.now, lsn=position, state_origin=origin, **published)
            results.append(self._record(result, started))
        return results

    # -- repair -----------------------------------------------------------------------------------

    @_records_failure
    def repair(self, spec: TableSpec, source: DataFrame, judged: DataFrame | None = None) -> DataFrame:
        """Make the target equal to ``source`` without copying it whole; returns the corrections as tagged rows.

        Only key ranges whose checksums differ are compared row by row.  The corrections,
        missed deletes included, are applied as one batch and the repaired target is written.
        Both checkpoints stay as they are.  ``judged`` names the target's rows to compare,
        if not all are to be.
        """
        started = time.monotonic()
        row, now = self.control.row(spec.name), self.control.target(spec) if judged is None else judged
        found = self.warehouse.stage(to_staging(corrections(source.select(*spec.columns), now, spec.key), spec), spec.name)
        published = publish(self.warehouse, spec, found, CONVERGE, max_deltas=0)
        result = LoadResult(spec.name, "applied", rows_read=None, rows_staged=found.rows, target_path=published.get("target_path"))
        result.run = self.control.update(spec.name, self.now, status=row["LastRunStatus"], **published)
        self._record(result, started)
        return found.frame

    # -- full load --------------------------------------------------------------------------------

    def full_load(
        self,
        sources: Mapping[str, DataFrame],
        specs: Sequence[TableSpec],
        target_root: str,
        overwrite: bool = False,
        parallel: int = 4,
    ) -> list[dict]:
        """Copy every row of each source to ``{target_root}/{table}``, without staging.

        A table whose key is NULL or held by several rows (exact repeats included) is
        not written.  Each copy is one scan-and-write job with no shuffle; the key check
        before it is a grouped count over the key column only.  An existing target is
        an error unless ``overwrite`` is set.  The new copy is then written to a new folder
        beside it (nothing is deleted) and becomes the table's target, as :meth:`adopt` does.
        Up to ``parallel`` tables are copied at once as concurrent Spark jobs.  Returns one
        summary row per table, and records one in the metrics.
        """
        inside_new_warehouse = self.warehouse.fresh and target_root.startswith(self.warehouse.root + "/")
        if not overwrite and not inside_new_warehouse:
            for spec in specs:
                path = f"{target_root}/{spec.name}"
                if path_exists(self.spark, path):
                    raise FileExistsError(f"target {path} exists; pass overwrite=True to replace it")
        self._held = []
        try:
            with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(specs)))) as pool:
                rows = list(pool.map(lambda spec: self._copy_table(spec, sources[spec.name], target_root, overwrite), specs))
        finally:
            held, self._held = self._held, None
            self.warehouse.record_metrics(held)
        for spec, row in zip(specs, rows):
            if overwrite and row["TargetPath"]:
                self.adopt(spec, row["TargetPath"])
        return rows

    def adopt(self, spec: TableSpec, path: str, position: str | None = None) -> int:
        """Make a full copy the table's target, and seed its watermark with the copy's newest stamp.

        ``position`` is the log position up to which the copy holds every change; without it
        the stored one stays.  Batches pending on the old target are not applied to the copy.
        """
        watermark = high_watermark_value(self.spark.read.parquet(path), spec.modified_col)
        origin = position if self.control.row(spec.name)["StateOrigin"] else None
        return self.control.update(
            spec.name, self.now, watermark=watermark, lsn=position, target_path=path, state_origin=origin
        )

    @_records_failure
    def _copy_table(self, spec: TableSpec, source: DataFrame, target_root: str, overwrite: bool) -> dict:
        started = time.monotonic()
        keys = list(spec.keys)
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        stats = (
            source.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                F.count_if((F.col("n") > 1) | null_key).alias("bad"),
            )
            .first()
        )
        rows_read, bad = int(stats["rows"]), int(stats["bad"])
        result = LoadResult(spec.name, "applied", rows_read=rows_read)
        if bad:
            result.outcome, result.error = "failed", f"KeyViolation: {bad} NULL or repeated keys"
            self._record(result, started)
            return {"TableName": spec.name, "RowsRead": rows_read, "RowsWritten": 0, "Status": "FAILED", "TargetPath": None}
        written = Observation(f"full_load_{spec.name}_{uuid.uuid4().hex[:8]}")
        copy = conform(source, spec, millis=False).observe(
            written, F.count(F.lit(1)).alias("rows")
        )
        path = f"{target_root}/{spec.name}"
        if overwrite and path_exists(self.spark, path):
            # Replacing: the new copy goes to a folder of its own; the old one is left in place.
            path = f"{target_root}/{spec.name}-{uuid.uuid4().hex[:10]}"
        copy.write.mode("errorifexists").parquet(path)
        result.inserted = result.rows_staged = int(written.get["rows"])
        self._record(result, started)
        return {
            "TableName": spec.name,
            "RowsRead": rows_read,
            "RowsWritten": result.inserted,
            "Status": "SUCCESS",
            "TargetPath": path,
        }


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path`` (probed through the parquet reader)."""
    try:
        spark.read.parquet(path)
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        return True


def publish(warehouse: Warehouse, spec: TableSpec, staged: Staged, mode: str, max_deltas: int) -> dict[str, object]:
    """Add a staged batch to the target's deltas, compacting once there are more than ``max_deltas``.

    Returns what the caller commits together with its checkpoint, as arguments of
    ``ControlTable.update``; it is empty when nothing changes.
    """
    if staged.rows == 0:
        return {}
    deltas = warehouse.control.deltas(spec) + [Delta(staged.path, mode, staged.rows)]
    return {"deltas": deltas} if len(deltas) <= max_deltas else compacted(warehouse, spec, deltas)


def compacted(warehouse: Warehouse, spec: TableSpec, deltas: list[Delta]) -> dict[str, object]:
    """Write the target with ``deltas`` applied as a new base; returns what to commit, as :func:`publish` does."""
    path = warehouse.new_target_path(spec.name)
    warehouse.write(replay(warehouse.spark, warehouse.control.base(spec), deltas, spec.keys, spec.schema), path)
    return {"target_path": path, "deltas": []}
