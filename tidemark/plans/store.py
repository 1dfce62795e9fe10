"""Where loads keep their state: versioned targets and a checkpoint table.

Parquet cannot update rows and a job must never overwrite the path it reads, so every
load writes its new target to a fresh folder and then records that folder in the
checkpoint table together with the new watermark or log position.  The checkpoint
table is a series of numbered snapshots (``RunNumber=N``), each one small file written
by one job; the highest number is current.  A load that stops after writing its data
but before its snapshot leaves the previous data and position in force, so a rerun
repeats the same window from the same state.  One writer per checkpoint table is
assumed.

Layout under a warehouse root::

    _control/RunNumber=N/   checkpoint snapshots, each in a folder of its own
    _metrics/<id>/          run metrics, one small folder per load
    _staging/<Table>/<id>/  staged batches, one folder per load
    <Table>/<id>/           target versions
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.stamps import stamp_lit
from tidemark.plans.deltas import DELTA_TYPE, Delta, deltas_from_row, replay
from tidemark.sources.tables import table_scan, table_sink
from tidemark.spec import TableSpec

#: Checkpoint table columns, as the loads read and report them.
CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("TableName", T.StringType(), True),
        T.StructField("LastWatermark", T.TimestampNTZType(), True),
        T.StructField("LastProcessedLSN", T.StringType(), True),
        T.StructField("LastRunStatus", T.StringType(), True),
        T.StructField("LastRunTime", T.TimestampNTZType(), True),
        T.StructField("ColumnList", T.ArrayType(T.StringType(), True), True),
    ]
)
CONTROL_COLUMNS = [f.name for f in CONTROL_SCHEMA.fields]
#: Stored snapshot: the checkpoint columns plus where each table's data lives — a base
#: folder and the staged batches still to be applied over it (see
#: :mod:`tidemark.plans.deltas`) — and, for streamed tables, the position the stream started after.
STORED_SCHEMA = T.StructType(
    list(CONTROL_SCHEMA.fields)
    + [
        T.StructField("TargetPath", T.StringType(), True),
        T.StructField("StateOrigin", T.StringType(), True),
        T.StructField("Deltas", T.ArrayType(DELTA_TYPE, True), True),
    ]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("PipelineName", T.StringType(), True),
        T.StructField("TableName", T.StringType(), True),
        T.StructField("RunNumber", T.LongType(), True),
        T.StructField("rows_read", T.LongType(), True),
        T.StructField("rows_staged", T.LongType(), True),
        T.StructField("rows_inserted", T.LongType(), True),
        T.StructField("rows_updated", T.LongType(), True),
        T.StructField("rows_deleted", T.LongType(), True),
        T.StructField("rows_written", T.LongType(), True),
        T.StructField("retries", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("started", T.TimestampNTZType(), True),
        T.StructField("duration_ms", T.LongType(), True),
    ]
)


class UnknownTable(KeyError):
    """A load or checkpoint update names a table the checkpoint table does not hold."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    A checkpoint folder set on the SparkContext (``setCheckpointDir``) is used when the
    setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext (Spark Connect) have no such folder
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; loads keep their state under it")
    return root.rstrip("/")


def _new_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:10]}"


@dataclass
class Staged:
    """A batch written to its staging folder, with what was observed on the way."""

    frame: DataFrame
    rows: int
    path: str
    seen: Mapping[str, object] = field(default_factory=dict)


@dataclass
class Warehouse:
    """A folder holding targets, staged batches, checkpoints and metrics."""

    spark: SparkSession
    root: str
    fresh: bool = False

    def __post_init__(self) -> None:
        self._control = ControlTable(self.spark, f"{self.root}/_control")
        if self.fresh:
            self._control.known_empty()

    @classmethod
    def for_job(cls, spark: SparkSession, name: str) -> Warehouse:
        """A new, empty warehouse for one run of a job, under the session's checkpoint folder."""
        return cls(spark, f"{checkpoint_root(spark)}/tidemark/{name}/{_new_id()}", fresh=True)

    @property
    def control(self) -> ControlTable:
        return self._control

    def new_target_path(self, table: str) -> str:
        return f"{self.root}/{table}/{_new_id()}"

    def new_staging_path(self, table: str) -> str:
        return f"{self.root}/_staging/{table}/{_new_id()}"

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Write ``df`` as parquet at a new ``path`` and return the written table."""
        return table_scan(self.spark, table_sink(df, path))

    def stage(self, df: DataFrame, table: str, *aggregates: Column) -> Staged:
        """Materialise a batch in a staging folder of its own: the batch, its row count and folder.

        The batch is read back from storage, which cuts its lineage: the merge reads it
        several times without recomputing the window, and a lost executor re-reads files
        rather than replaying the log scan.  The row count and further ``aggregates`` ride on
        the write.
        """
        counted = Observation(f"staged_{uuid.uuid4().hex[:8]}")
        path = self.new_staging_path(table)
        staged = self.write(df.observe(counted, F.count(F.lit(1)).alias("rows"), *aggregates), path)
        return Staged(staged, int(counted.get["rows"]), path, counted.get)

    def record_metrics(self, rows: Sequence[Mapping]) -> None:
        if not rows:
            return
        df = self.spark.createDataFrame([tuple(r.get(f.name) for f in METRICS_SCHEMA.fields) for r in rows], METRICS_SCHEMA)
        # A folder of its own: tables of one run may record at the same time.
        df.coalesce(1).write.parquet(f"{self.root}/_metrics/{_new_id()}")

    def metrics(self) -> DataFrame:
        return self.spark.read.schema(METRICS_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.root}/_metrics")


_UNKNOWN = object()
_SNAPSHOT_FILE = re.compile(r"(.*/RunNumber=(\d+)(?:/Commit=[^/]+)?)/[^/]+$")


def settled(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and return the written table.

    Spark then knows its true size, and need not shuffle a large table to join it with a few rows.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tidemark/_settled/{label}-{_new_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class ControlTable:
    """The checkpoint table: one row per replicated table, committed as numbered snapshots.

    The newest run number is found once by listing the snapshots and then followed in
    memory through this object's own commits (one writer per checkpoint table).
    """

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        self._latest = _UNKNOWN
        self._folder: str | None = None
        self._rows = None
        self._seed: DataFrame | None = None

    def known_empty(self) -> None:
        """Mark a checkpoint table known to have no snapshot yet (a new folder)."""
        self._latest = None

    def latest_run(self) -> int | None:
        """The newest finished snapshot's number.

        A snapshot's file appears once its commit has finished, so a folder that a stopped
        commit left behind holds none and does not count.
        """
        if self._latest is not _UNKNOWN:
            return self._latest
        try:
            files = self.spark.read.schema(STORED_SCHEMA).parquet(self.path).inputFiles()
        except Exception as exc:  # an empty or missing folder has no snapshot yet
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise
        # The listing alone names every snapshot; no file is opened.
        runs = [(int(m.group(2)), m.group(1)) for m in map(_SNAPSHOT_FILE.match, files) if m]
        self._latest, self._folder = max(runs) if runs else (None, None)
        return self._latest

    def stored(self) -> DataFrame:
        """The latest snapshot with its target folders."""
        run = self.latest_run()
        if run is None and self._seed is not None:
            return self._seed
        if run is None:
            raise RuntimeError(f"checkpoint table {self.path} has no snapshot")
        return self.spark.read.schema(STORED_SCHEMA).parquet(self._folder)

    def current(self) -> DataFrame:
        """The checkpoint rows in force, in the checkpoint table's columns."""
        return self.stored().select(*CONTROL_COLUMNS)

    def rows(self) -> dict[str, Row]:
        """The rows in force by table name; the table is small (one row per replicated table)."""
        if self._rows is None:
            self._rows = {r["TableName"]: r for r in self.stored().collect()}
        return self._rows

    def row(self, table: str) -> Row:
        rows = self.rows()
        if table not in rows:
            raise UnknownTable(f"no checkpoint row for table {table!r}")
        return rows[table]

    def commit(self, snapshot: DataFrame) -> int:
        """Write ``snapshot`` (all rows) as the next run; returns its number."""
        latest = self.latest_run()
        run = 0 if latest is None else latest + 1
        out = snapshot.select(
            *[
                (F.col(f.name) if f.name in snapshot.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in STORED_SCHEMA.fields
            ]
        )
        # A name of its own: the same number may lie there from a commit that was stopped.
        folder = f"{self.path}/RunNumber={run}/Commit={uuid.uuid4().hex}"
        out.coalesce(1).write.mode("errorifexists").parquet(folder)
        self._latest, self._folder = run, folder
        self._rows = None
        return run

    def bootstrap(
        self, control: DataFrame, target_paths: Mapping[str, str] | None = None, persist: bool = True
    ) -> int | None:
        """Start from an existing checkpoint table, pointing each table at its current target.

        With ``persist=False`` the starting rows are only held as the state before the
        first commit, which then writes run 0; nothing is written for a run that never
        commits, whose state is the existing checkpoint table anyway.
        """
        paths = dict(target_paths or {})
        path_col = F.lit(None).cast("string")
        for name, p in paths.items():
            path_col = F.when(F.col("TableName") == name, F.lit(p)).otherwise(path_col)
        seed = control.select(
            *CONTROL_COLUMNS,
            path_col.alias("TargetPath"),
            F.lit(None).cast("string").alias("StateOrigin"),
            F.array().cast(T.ArrayType(DELTA_TYPE)).alias("Deltas"),
        )
        if persist:
            return self.commit(seed)
        if self.latest_run() is not None:
            raise RuntimeError(f"checkpoint table {self.path} already has snapshots")
        self._seed = seed
        self._rows = None
        return None

    def update(
        self,
        table: str,
        now: dt.datetime,
        watermark: dt.datetime | str | None = None,
        lsn: str | None = None,
        status: str = "SUCCESS",
        target_path: str | None = None,
        deltas: list[Delta] | None = None,
        state_origin: str | None = None,
    ) -> int:
        """Record a finished load of ``table``.  A watermark may come as text, such as ``2024-06-30 12:00:00.123``.

        Sets each supplied checkpoint and keeps the other, writes the status and run
        time, and moves the table to ``target_path`` and ``deltas`` if given (a new
        target folder without deltas starts with none).  An unknown table is an error.
        """
        rows = self.rows()
        if table not in rows:
            raise UnknownTable(f"no checkpoint row for table {table!r}")
        # The table is one row per replicated table: the next snapshot is built from the
        # rows in hand, written, and kept as the rows in force.
        changed = rows[table].asDict()
        if isinstance(watermark, str):
            watermark = dt.datetime.fromisoformat(watermark)
        for column, value in (
            ("LastWatermark", watermark),
            ("LastProcessedLSN", lsn),
            ("LastRunStatus", status),
            ("LastRunTime", now),
            ("TargetPath", target_path),
            ("StateOrigin", state_origin),
        ):
            if value is not None:
                changed[column] = value
        if deltas is None and target_path is not None:
            deltas = []
        if deltas is not None:
            changed["Deltas"] = [d.as_row() for d in deltas]
        snapshot = [changed if name == table else r.asDict() for name, r in rows.items()]
        names = [f.name for f in STORED_SCHEMA.fields]
        frame = self.spark.createDataFrame([tuple(r[n] for n in names) for r in snapshot], STORED_SCHEMA)
        run = self.commit(frame)
        self._rows = {r["TableName"]: Row(**{n: r[n] for n in names}) for r in snapshot}
        return run

    def base(self, spec: TableSpec) -> DataFrame:
        """The table's base folder, or an empty table when it has never been written."""
        path = self.row(spec.name)["TargetPath"]
        if path is None:
            return self.spark.createDataFrame([], spec.schema)
        return self.spark.read.parquet(path)

    def deltas(self, spec: TableSpec) -> list[Delta]:
        return deltas_from_row(self.row(spec.name)["Deltas"])

    def target(self, spec: TableSpec) -> DataFrame:
        """The table's current contents: its base with its pending deltas applied."""
        return replay(self.spark, self.base(spec), self.deltas(spec), spec.keys, spec.schema)


def advance_rows(
    current: DataFrame,
    tables: Sequence[str],
    now: dt.datetime,
    watermark: dt.datetime | None = None,
    lsn: str | None = None,
    status: str = "SUCCESS",
    target_path: str | None = None,
    deltas: list[Delta] | None = None,
    state_origin: str | None = None,
) -> DataFrame:
    """Checkpoint rows with ``tables`` advanced: ``coalesce(new, old)`` per checkpoint."""
    hit = F.col("TableName").isin(*tables)

    def setting(column: str, value, dtype: str) -> F.Column:
        if value is None:
            return F.col(column)
        literal = stamp_lit(value) if isinstance(value, dt.datetime) else F.lit(value).cast(dtype)
        return F.when(hit, literal).otherwise(F.col(column))

    cols = {
        "TableName": F.col("TableName"),
        "LastWatermark": setting("LastWatermark", watermark, "timestamp_ntz"),
        "LastProcessedLSN": setting("LastProcessedLSN", lsn, "string"),
        "LastRunStatus": setting("LastRunStatus", status, "string"),
        "LastRunTime": setting("LastRunTime", now, "timestamp_ntz"),
        "ColumnList": F.col("ColumnList"),
    }
    if "TargetPath" in current.columns:
        cols["TargetPath"] = setting("TargetPath", target_path, "string")
    if "StateOrigin" in current.columns:
        cols["StateOrigin"] = setting("StateOrigin", state_origin, "string")
    if "Deltas" in current.columns:
        if deltas is None and target_path is not None:
            deltas = []
        if deltas is not None:
            listed = F.array(
                *[F.struct(F.lit(d.path).alias("path"), F.lit(d.mode).alias("mode"), F.lit(d.rows).cast("bigint").alias("rows")) for d in deltas]
            ).cast(T.ArrayType(DELTA_TYPE))
            cols["Deltas"] = F.when(hit, listed).otherwise(F.col("Deltas"))
        else:
            cols["Deltas"] = F.col("Deltas")
    return current.select(*[c.alias(n) for n, c in cols.items()])
