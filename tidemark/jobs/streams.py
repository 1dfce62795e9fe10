"""Streaming jobs over the change logs, run until every arrived file is consumed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.context import JobContext
from tidemark.plans.loads import LoadResult
from tidemark.sources.tables import CHANGE_LOGS
from tidemark.spec import CUSTOMERS, ORDERS, TableSpec
from tidemark.streaming.cdc_stream import CdcStream
from tidemark.streaming.change_counts import ChangeCounts
from tidemark.streaming.serving import ServedOrders


def _arrivals(folder: str, table: str) -> str:
    """The change files of one log: the stored log and any files delivered beside it."""
    return f"{folder.rstrip('/')}/{table}.*"


def _stream(ctx: JobContext, spec: TableSpec, after_batch: Callable[[DataFrame], None] | None = None) -> CdcStream:
    return CdcStream(
        ctx.spark,
        ctx.warehouse,
        spec,
        source=_arrivals(ctx.tables.folder, CHANGE_LOGS[spec.name]),
        checkpoint_location=f"{ctx.warehouse.root}/_stream/{spec.name}/checkpoint",
        after_batch=after_batch,
    )


def stream_load(ctx: JobContext, spec: TableSpec) -> LoadResult:
    """Stream all arrived changes into a table's target; a failure is recorded and returned, not raised."""
    try:
        _stream(ctx, spec).run()
    except Exception as exc:  # the stream has recorded it
        return LoadResult(spec.name, "failed", error=str(exc))
    return LoadResult(spec.name, "applied")


def _streamed(spark: SparkSession, folder: str, job: str, spec: TableSpec) -> DataFrame:
    ctx = JobContext.writing(spark, folder, job)
    _stream(ctx, spec).run()
    return ctx.target(spec)


def cdc_load_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep an orders target in step with the order change log read as a stream; returns the target."""
    return _streamed(spark, folder, "cdc_load_stream", ORDERS)


def cdc_load_customers_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a customers target in step with the customer change log read as a stream; returns the target."""
    return _streamed(spark, folder, "cdc_load_customers_stream", CUSTOMERS)


def serve_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a reporting table of orders with their customer's details in step with both change logs, read as streams."""
    ctx = JobContext.writing(spark, folder, "serve_orders_stream")
    served = ServedOrders(ctx.warehouse)
    _stream(ctx, CUSTOMERS, served.take_customers).run()
    _stream(ctx, ORDERS, served.take_orders).run()
    return served.current()


def change_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct changes and greatest position per table and operation, counted by a streaming query."""
    ctx = JobContext.writing(spark, folder, "change_counts_stream")
    counts = ChangeCounts(
        spark,
        sources={s.name: _arrivals(folder, CHANGE_LOGS[s.name]) for s in (CUSTOMERS, ORDERS)},
        schemas={s.name: s.changelog_schema for s in (CUSTOMERS, ORDERS)},
        output=f"{ctx.warehouse.root}/change_counts",
        checkpoint_location=f"{ctx.warehouse.root}/_stream/change_counts/checkpoint",
    )
    counts.run()
    return counts.current()
