"""Reading and writing tables.

A data set folder holds one parquet table per name (``{folder}/{name}.parquet``): the
source extracts, the replicas as the last load left them, the per-table change logs,
the checkpoint table and the raw lines of dropped CSV files.  :class:`TableSet` maps
each replicated table to those names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.spec import ALL_TABLES, TableSpec

#: Extract, replica and change-log table names for each replicated table.
EXTRACTS = {
    "Customers": "customers_src",
    "Products": "products_src",
    "Orders": "orders_src",
    "OrderItems": "order_lines_src",
}
REPLICAS = {"Customers": "customers_replica", "Orders": "orders_replica"}
CHANGE_LOGS = {"Customers": "customer_changes_log", "Orders": "order_changes_log"}
#: The catalog's own log.  Products has no stored position, so its log does not bound the usual runs.
PRODUCTS_LOG = "products_changes_log"
CONTROL_TABLE = "etl_control"
LANDING_LINES = "landing_lines"


def table_scan(
    spark: SparkSession,
    path: str | None = None,
    columns: list[str] | None = None,
    where: Column | str | None = None,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table, optionally a column subset and a filter; both reach the scan.

    ``fmt`` and ``options`` go to Spark's reader unchanged, so a database table is read
    with ``fmt="jdbc"`` and ``url``, ``dbtable`` and, for a parallel read,
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` (no
    ``path``).
    """
    reader = spark.read.format(fmt).options(**options)
    df = reader.load(path) if path is not None else reader.load()
    if where is not None:
        df = df.where(F.expr(where) if isinstance(where, str) else where)
    if columns is not None:
        df = df.select(*columns)
    return df


def table_sink(df: DataFrame, path: str, spec: TableSpec | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` (columns matched by name to ``spec``, in table order) as parquet at ``path``.

    ``mode`` is ``errorifexists`` (a new table) or ``append``; a table is never replaced
    in place — a new version goes to a new path.
    """
    if mode not in ("errorifexists", "append"):
        raise ValueError(f"mode must be 'errorifexists' or 'append', not {mode!r}")
    out = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields]) if spec else df
    out.write.mode(mode).parquet(path)
    return path


@dataclass
class TableSet:
    """The tables of one data set folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return table_scan(self.spark, self.path(name))

    def extract(self, spec: TableSpec) -> DataFrame:
        return self.table(EXTRACTS[spec.name])

    def replica_path(self, spec: TableSpec) -> str | None:
        return self.path(REPLICAS[spec.name]) if spec.name in REPLICAS else None

    def replica(self, spec: TableSpec) -> DataFrame:
        return self.table(REPLICAS[spec.name])

    def change_log(self, spec: TableSpec) -> DataFrame:
        return self.table(CHANGE_LOGS[spec.name])

    def change_logs(self) -> dict[str, DataFrame]:
        """Every change log, by replicated table name."""
        return {s.name: self.change_log(s) for s in ALL_TABLES if s.name in CHANGE_LOGS}

    def control(self) -> DataFrame:
        return self.table(CONTROL_TABLE)

    def landing_lines(self) -> DataFrame:
        return self.table(LANDING_LINES)
