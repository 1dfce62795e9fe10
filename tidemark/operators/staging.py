"""Shaping batches: the staging layout, the checkpoint's column list and declared types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.stamps import truncate_to_millis
from tidemark.spec import TAG, TableSpec


def project_columns(
    df: DataFrame, column_list: Sequence[str] | None, spec: TableSpec | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the columns a checkpoint row lists (``ColumnList``), keeping the tag if present.

    A NULL list falls back to the table definition's columns; ``keep`` names further
    columns to carry along.
    """
    names = list(column_list) if column_list else (spec.columns if spec else df.columns)
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise KeyError(f"columns {missing} are listed but not in the batch")
    extra = [c for c in [TAG, *keep] if c in df.columns and c not in names]
    return df.select(*names, *extra)


def to_staging(df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """A batch in the staging layout: the table's columns, typed, then ``CDC_Operation``.

    Columns are matched by name; a batch without tags (a watermark batch) gets a NULL
    tag.  ``keep`` names further columns to carry along after the tag.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    tag = F.col(TAG) if TAG in df.columns else F.lit(None).cast("string")
    return df.select(*cols, tag.alias(TAG), *keep)


def conform(df: DataFrame, spec: TableSpec, millis: bool = True) -> DataFrame:
    """Rows in the declared column order and types; stamps cut to milliseconds when ``millis``.

    Apply window filters before this step: a filter on a rebuilt stamp no longer reaches
    the scan.
    """
    out = []
    for f in spec.schema.fields:
        c = F.col(f.name)
        if millis and isinstance(f.dataType, T.TimestampNTZType):
            c = truncate_to_millis(c.cast("timestamp_ntz"))
        out.append(c.cast(f.dataType).alias(f.name))
    return df.select(*out)
